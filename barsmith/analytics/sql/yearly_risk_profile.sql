WITH compounded AS (
    SELECT *, year(trade_date)::INT AS trade_year,
           product(1 + pct_chg / 100) OVER (PARTITION BY ts_code, year(trade_date) ORDER BY trade_date) AS wealth
    FROM $daily_returns
),
peaks AS (
    SELECT *, greatest(1, max(wealth) OVER (PARTITION BY ts_code, trade_year ORDER BY trade_date)) AS peak
    FROM compounded
)
SELECT ts_code, trade_year, count(*) AS day_count, product(1 + pct_chg / 100) AS growth,
       min(wealth / peak) AS worst_peak_ratio, stddev_samp(pct_chg) * sqrt(252) AS volatility,
       list(pct_chg ORDER BY pct_chg)[(count(*) + 19) // 20] AS return_p05
FROM peaks
GROUP BY ts_code, trade_year
