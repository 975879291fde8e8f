SELECT *, min(trade_date) OVER (PARTITION BY ts_code) AS first_date
FROM $current_quotes
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ts_code)
