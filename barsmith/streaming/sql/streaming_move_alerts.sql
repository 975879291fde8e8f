SELECT DISTINCT ts_code, trade_date, if(pct_chg > 0, 'up', 'down') AS direction, name, industry
FROM $typed_deliveries deliveries JOIN $universe_screen universe USING (ts_code)
WHERE trade_date IS NOT NULL AND abs(pct_chg) >= 9.9
