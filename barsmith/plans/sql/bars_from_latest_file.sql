SELECT * EXCLUDE (file_name, action)
FROM $converted_files
WHERE file_name = (
    SELECT max(file_name) FROM history_lines WHERE regexp_full_match(file_name, 'merged_stocks_data_[0-9]{8}\.csv')
)
