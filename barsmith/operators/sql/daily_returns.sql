SELECT ts_code, trade_date, pct_chg FROM $current_quotes WHERE pct_chg > -100
