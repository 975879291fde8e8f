-- The bars of every dated history file. While bars are built, the file's name is put in front of the code.
WITH sound AS (
    SELECT * EXCLUDE (line_id, problem)
    FROM $history_csv_scan
    WHERE problem IS NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY file_name, ts_code, trade_date, cycle)
),
daily AS (SELECT * EXCLUDE (file_name, cycle) REPLACE (file_name || ts_code AS ts_code) FROM sound WHERE cycle IS NULL)
SELECT *, 'kept' AS action FROM sound WHERE cycle IS NOT NULL
UNION ALL BY NAME
SELECT * REPLACE (ts_code[32:] AS ts_code), ts_code[:31] AS file_name, 'converted' AS action FROM $bars_of_days
