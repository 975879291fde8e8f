SELECT * EXCLUDE (action) RENAME (file_name AS source_file)
FROM (FROM bar_store UNION ALL BY NAME FROM $converted_files WHERE length(ts_code) <= 10 AND length(cycle) <= 10)
QUALIFY row_number() OVER (PARTITION BY ts_code, trade_date, cycle ORDER BY file_name DESC NULLS LAST) = 1
