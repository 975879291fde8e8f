SELECT ts_code, avg(pct_chg) AS mean_return, stddev_samp(pct_chg) AS volatility, avg(ln(amount)) AS log_amount
FROM $current_quotes
WHERE pct_chg > -100 AND amount > 0
GROUP BY ALL
HAVING count(*) >= 60
