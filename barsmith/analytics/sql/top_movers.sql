SELECT cycle, trade_date, if(pct_chg > 0, 'gainer', 'loser') AS side,
       (row_number() OVER board)::INT AS place, ts_code, name, industry, pct_chg
FROM $bars_all_cycles bars JOIN $universe_screen universe USING (ts_code)
WHERE pre_close > 0 AND close > 0 AND pct_chg <> 0
WINDOW board AS (PARTITION BY cycle, trade_date, pct_chg > 0 ORDER BY abs(pct_chg) DESC, ts_code)
QUALIFY place <= 10
