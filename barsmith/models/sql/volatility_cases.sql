-- Every month with a volatility whose previous month has one too.
WITH months AS (
    SELECT ts_code, last_day(trade_date) AS month_end, stddev_samp(pct_chg) AS actual
    FROM $daily_returns
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT months.*, earlier.actual AS previous
FROM months JOIN months earlier USING (ts_code)
WHERE date_diff('month', earlier.month_end, months.month_end) = 1
