SELECT quotes.ts_code, quotes.trade_date, known.trade_date AS snapshot_date, close,
       round_even(total_share * close * 10, 0) / 10 AS TMC,
       round_even(float_share * close * 10, 0) / 10 AS CMV,
       if(float_share > 0, vol / float_share / 10000, NULL) AS turnover_pct
FROM $current_quotes quotes
ASOF LEFT JOIN $fundamentals_snapshots known ON quotes.ts_code = known.ts_code AND quotes.trade_date >= known.trade_date
