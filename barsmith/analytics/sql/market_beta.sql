WITH pairs AS (SELECT *, avg(pct_chg) OVER (PARTITION BY trade_date) AS market FROM $daily_returns)
SELECT ts_code, month_end, count(*) AS day_count, regr_slope(pct_chg, market) AS beta,
       regr_intercept(pct_chg, market) AS alpha, corr(pct_chg, market) AS correlation
FROM (SELECT DISTINCT ts_code, last_day(trade_date) AS month_end FROM pairs) JOIN pairs USING (ts_code)
WHERE date_diff('month', trade_date, month_end) BETWEEN 0 AND 11
GROUP BY ALL
HAVING day_count >= 60 AND min(pct_chg) < max(pct_chg) AND min(market) < max(market)
