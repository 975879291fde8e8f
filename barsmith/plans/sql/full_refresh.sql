WITH incoming AS (FROM $universe_bars WHERE length(ts_code) <= 10)
FROM bar_store ANTI JOIN incoming USING (ts_code, trade_date, cycle)
UNION ALL BY NAME
FROM incoming
