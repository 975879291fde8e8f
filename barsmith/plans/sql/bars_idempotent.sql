WITH outputs AS (
    SELECT file_name, cycle, action, count(*) AS row_count, count(DISTINCT ts_code) AS code_count,
           coalesce(sum(vol), 0) AS vol_sum
    FROM $converted_files
    GROUP BY ALL
)
SELECT 1 AS pass_no, * FROM outputs
UNION ALL
SELECT 2, * REPLACE ('kept' AS action) FROM outputs
