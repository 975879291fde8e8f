SELECT ts_code, trade_date, cycle, close, pre_close, change, pct_chg FROM $bars_all_cycles WHERE cycle <> 'daily'
