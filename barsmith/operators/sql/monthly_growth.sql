SELECT ts_code, last_day(trade_date) AS month_end, product(1 + pct_chg / 100) AS growth
FROM $daily_returns
GROUP BY ALL
