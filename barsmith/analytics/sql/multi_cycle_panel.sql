WITH bars AS $bars_all_cycles
SELECT d.ts_code, d.trade_date, d.close,
       w.trade_date AS week_date, w.close AS week_close, w.pct_chg AS week_pct_chg,
       m.trade_date AS month_date, m.close AS month_close, m.pct_chg AS month_pct_chg,
       q.trade_date AS quarter_date, q.close AS quarter_close, q.pct_chg AS quarter_pct_chg,
       y.trade_date AS year_date, y.close AS year_close, y.pct_chg AS year_pct_chg
FROM (FROM bars WHERE cycle = 'daily') d
ASOF LEFT JOIN (FROM bars WHERE cycle = 'weekly') w ON d.ts_code = w.ts_code AND d.trade_date > w.trade_date
ASOF LEFT JOIN (FROM bars WHERE cycle = 'monthly') m ON d.ts_code = m.ts_code AND d.trade_date > m.trade_date
ASOF LEFT JOIN (FROM bars WHERE cycle = 'quarterly') q ON d.ts_code = q.ts_code AND d.trade_date > q.trade_date
ASOF LEFT JOIN (FROM bars WHERE cycle = 'yearly') y ON d.ts_code = y.ts_code AND d.trade_date > y.trade_date
