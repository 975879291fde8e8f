-- Trades are found from their entry and exit days, and not by carrying a position forward.
WITH days AS (
    SELECT ts_code, trade_date, adjusted.close, coalesce(quotes.pct_chg, 0) AS move, row_number() OVER history AS day_no,
           avg(adjusted.close) OVER (history ROWS 4 PRECEDING) AS short_mean,
           avg(adjusted.close) OVER (history ROWS 19 PRECEDING) AS long_mean,
           (date_trunc('month', trade_date) - INTERVAL 1 DAY)::DATE AS month_end
    FROM $adjusted_bars adjusted JOIN $current_quotes quotes USING (ts_code, trade_date)
    WHERE cycle = 'daily'
    WINDOW history AS (PARTITION BY ts_code ORDER BY trade_date)
),
orders AS (
    SELECT *, lag(day_no >= 20 AND short_mean > 1.000000001 * long_mean AND member IS NOT NULL, 1, false)
                  OVER (PARTITION BY ts_code ORDER BY trade_date) AS wanted
    FROM days LEFT JOIN (SELECT ts_code, month_end, true AS member FROM $point_in_time_universe) USING (ts_code, month_end)
),
chances AS (
    SELECT buy.ts_code, buy.trade_date AS entry_date, buy.day_no, buy.close,
           sale.trade_date AS exit_date, sale.day_no AS exit_no, sale.close AS exit_close
    FROM (FROM orders WHERE wanted AND move < 9.9) buy
    ASOF LEFT JOIN (FROM orders WHERE NOT wanted AND move > -9.9) sale
        ON buy.ts_code = sale.ts_code AND buy.day_no < sale.day_no
    QUALIFY buy.day_no = min(buy.day_no) OVER (PARTITION BY buy.ts_code, sale.day_no)
)
SELECT ts_code, entry_date, exit_date, (coalesce(exit_no, last_no) - day_no)::INT AS days_held,
       coalesce(exit_close * 0.999, last_close) / close * 0.999 AS growth
FROM chances JOIN (SELECT ts_code, max(day_no) AS last_no, arg_max(close, day_no) AS last_close FROM days GROUP BY ALL)
    USING (ts_code)
