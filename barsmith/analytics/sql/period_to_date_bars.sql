WITH daily AS $current_quotes,
days AS (FROM $days_in_periods WHERE cycle <> 'daily')
SELECT ts_code, today.trade_date, cycle, period_end, count(*)::INT AS day_count,
       arg_min(seen.open, seen.trade_date) FILTER (seen.open IS NOT NULL) AS open,
       max(seen.high) AS high, min(seen.low) AS low,
       arg_max(seen.close, seen.trade_date) FILTER (seen.close IS NOT NULL) AS close,
       coalesce(sum(seen.vol), 0) AS vol
FROM days today JOIN days seen USING (ts_code, cycle, period_end)
WHERE seen.trade_date <= today.trade_date
GROUP BY ALL
