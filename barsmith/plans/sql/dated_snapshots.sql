WITH archived AS (
    SELECT file_name, ts_code, line_id FROM $dated_bar_lines WHERE file_name <> 'merged_stocks_data_20120314.csv'
    UNION ALL
    SELECT file_name, ts_code, line_id FROM $loadable_bar_lines WHERE file_name = 'merged_stocks_data_20120314.csv'
)
SELECT file_name[20:27] AS run_date, count(*) AS row_count, count(DISTINCT nullif(ts_code, '')) AS code_count,
       max(line_id) AS last_line_id, file_name = max(file_name) OVER () AS is_latest
FROM archived
GROUP BY file_name
