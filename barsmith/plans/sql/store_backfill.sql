WITH history AS (FROM $universe_history WHERE length(ts_code) <= 10),
restated AS (SELECT ts_code FROM $restated_prices),
news AS (
    FROM history
    ANTI JOIN restated USING (ts_code)
    ANTI JOIN (FROM bar_store WHERE cycle = 'daily') held USING (ts_code, trade_date)
),
reloaded AS (WITH daily AS (FROM history SEMI JOIN restated USING (ts_code)) FROM $bars_of_days)
FROM $store_with_quotes_applied extended ANTI JOIN reloaded USING (ts_code, trade_date, cycle)
UNION ALL BY NAME
FROM reloaded
