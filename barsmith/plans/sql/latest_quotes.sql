FROM $current_quotes
WHERE ts_code[1] NOT IN ('8', '9')
QUALIFY trade_date = max(trade_date) OVER ()
