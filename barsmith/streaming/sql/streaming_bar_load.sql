SELECT * EXCLUDE (line_id) RENAME (file_name AS source_file)
FROM (FROM bar_store UNION ALL BY NAME FROM $loadable_bar_lines)
QUALIFY row_number() OVER (PARTITION BY ts_code, trade_date, cycle ORDER BY file_name DESC NULLS LAST) = 1
