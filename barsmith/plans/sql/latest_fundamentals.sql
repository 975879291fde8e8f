FROM $current_fundamentals WHERE ts_code[1] <> '8'
