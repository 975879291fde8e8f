SELECT * EXCLUDE (fits)
FROM $dated_bar_lines
WHERE fits
QUALIFY row_number() OVER (PARTITION BY file_name, ts_code, trade_date, cycle ORDER BY line_id DESC) = 1
