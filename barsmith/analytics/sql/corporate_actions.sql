WITH days AS (SELECT *, dense_rank() OVER (ORDER BY trade_date) AS day_no FROM $current_quotes)
SELECT today.ts_code, today.trade_date, eve.close AS prior_close, today.pre_close, today.pre_close / eve.close AS ratio
FROM days today JOIN days eve ON eve.ts_code = today.ts_code AND eve.day_no = today.day_no - 1
WHERE today.close > 0 AND today.pre_close > 0 AND eve.close - today.pre_close > 0.005
