SELECT ts_code, month_end, growth, pb, profit_yoy, npr, total_assets
FROM $monthly_growth growths JOIN $fundamentals_snapshots known USING (ts_code)
WHERE date_diff('month', trade_date, month_end) = 1
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ts_code, month_end)
