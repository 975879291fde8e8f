FROM bar_files WHERE file_name = (SELECT max(file_name) FROM $dated_bar_lines)
