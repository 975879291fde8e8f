WITH incoming AS (
    SELECT * EXCLUDE (file_name, line_id) FROM $loadable_bar_lines WHERE file_name = 'merged_stocks_data_20120314.csv'
)
FROM bar_store ANTI JOIN incoming USING (ts_code, trade_date, cycle)
UNION ALL BY NAME
FROM incoming
