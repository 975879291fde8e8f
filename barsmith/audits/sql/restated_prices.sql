WITH days AS (
    SELECT ts_code, trade_date, quotes.close / held.close AS ratio, abs(quotes.close - held.close) > 0.005 AS restated,
           count(*) OVER (PARTITION BY ts_code) AS compared_days
    FROM $current_quotes quotes JOIN bar_store held USING (ts_code, trade_date)
    WHERE cycle = 'daily' AND quotes.close > 0 AND held.close > 0 AND isfinite(held.close)
)
SELECT ts_code, compared_days, count(*) AS restated_days, min(trade_date) AS first_restated,
       max(trade_date) AS last_restated, min(ratio) AS least_ratio, max(ratio) AS greatest_ratio
FROM days
WHERE restated
GROUP BY ALL
