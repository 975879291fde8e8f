WITH ratios AS (
    SELECT *, coalesce(if(pre_close > 0, pre_close, NULL) / lag(close) OVER code, 1) AS ratio
    FROM $current_quotes
    WHERE close > 0
    WINDOW code AS (PARTITION BY ts_code ORDER BY trade_date)
),
daily AS (
    SELECT *, coalesce(product(ratio) OVER later, 1) AS factor
    FROM ratios
    WINDOW later AS (PARTITION BY ts_code ORDER BY trade_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT ts_code, period_end AS trade_date, cycle,
       first(open * factor ORDER BY days.trade_date) FILTER (open IS NOT NULL) AS open,
       max(high * factor) AS high, min(low * factor) AS low,
       last(close * factor ORDER BY days.trade_date) AS close, last(factor ORDER BY days.trade_date) AS factor
FROM $days_in_periods days
GROUP BY ts_code, period_end, cycle
