-- Each row of `daily` once per cycle, with the end of its period.
SELECT daily.*,
       unnest(['daily', 'weekly', 'monthly', 'quarterly', 'yearly']) AS cycle,
       unnest([
           trade_date,
           trade_date + ((12 - isodow(trade_date)) % 7)::INT,
           last_day(trade_date),
           last_day(make_date(year(trade_date), 3 * quarter(trade_date), 1)),
           make_date(year(trade_date), 12, 31)
       ]) AS period_end
FROM daily
