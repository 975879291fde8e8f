WITH starts AS (
    FROM $typed_name_changes
    WHERE ts_code[1] NOT IN ('T', 'A', '9', '8', '7') AND name IS NOT NULL AND start_date IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY ts_code, start_date)
),
renamed AS (FROM starts QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY ts_code ORDER BY start_date))
SELECT ts_code, (row_number() OVER code)::INT AS version, name, start_date AS valid_from,
       lead(start_date) OVER code - 1 AS valid_to, change_reason, contains(name, 'ST') AS flagged
FROM renamed
WINDOW code AS (PARTITION BY ts_code ORDER BY start_date)
