WITH versions AS (
    SELECT file_name, ts_code, trade_date, cycle,
           [open, high, low, close, pre_close, change, pct_chg, vol, amount] AS figures
    FROM (
        (WITH measured AS (SELECT *, '' AS file_name FROM bar_store) FROM $finite_measures)
        UNION ALL BY NAME
        FROM $loadable_bar_lines
    )
),
effects AS (
    SELECT loaded.file_name,
           count(*) FILTER (earlier.figures IS NULL) AS inserted,
           count(*) FILTER (earlier.figures IS NOT DISTINCT FROM loaded.figures) AS unchanged,
           count(*) AS winners
    FROM versions loaded ASOF LEFT JOIN versions earlier
      ON loaded.ts_code = earlier.ts_code AND loaded.trade_date = earlier.trade_date AND loaded.cycle = earlier.cycle
     AND loaded.file_name > earlier.file_name
    GROUP BY ALL
),
files AS (
    SELECT file_name, rows_read, rejected, coalesce(inserted, 0) AS inserted, coalesce(unchanged, 0) AS unchanged,
           coalesce(winners, 0) AS winners
    FROM (
        SELECT file_name, count(*) AS rows_read, count(*) FILTER (NOT fits) AS rejected
        FROM $dated_bar_lines
        GROUP BY ALL
    )
    LEFT JOIN effects USING (file_name)
)
SELECT file_name, rows_read, rejected, rows_read - rejected - winners AS superseded, inserted,
       winners - inserted - unchanged AS updated, unchanged,
       ((SELECT count(*) FROM bar_store) + sum(inserted) OVER (ORDER BY file_name))::BIGINT AS table_rows
FROM files
