WITH findings AS $bar_reconciliation,
daily AS (WITH measured AS (SELECT * EXCLUDE (cycle) FROM bar_store WHERE cycle = 'daily') FROM $finite_measures)
FROM bar_store ANTI JOIN findings USING (ts_code, trade_date, cycle)
UNION ALL BY NAME
FROM $bars_of_days rebuilt SEMI JOIN findings USING (ts_code, trade_date, cycle)
