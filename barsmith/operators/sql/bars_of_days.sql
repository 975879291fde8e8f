-- All five cycles of bars from the quotes in `daily`.
WITH periods AS (
    SELECT ts_code, period_end, cycle,
           first(open ORDER BY trade_date) FILTER (open IS NOT NULL) AS open,
           max(high) AS high,
           min(low) AS low,
           last(close ORDER BY trade_date) FILTER (close IS NOT NULL) AS close,
           coalesce(sum(vol), 0) AS vol,
           coalesce(sum(amount), 0) AS amount
    FROM $days_in_periods
    WHERE cycle <> 'daily'
    GROUP BY ALL
),
surviving AS (
    SELECT *, lag(close, 1, 0) OVER (PARTITION BY ts_code, cycle ORDER BY period_end) AS pre_close
    FROM periods
    WHERE COLUMNS(['open', 'high', 'low', 'close']) IS NOT NULL
)
SELECT *, 'daily' AS cycle FROM daily
UNION ALL BY NAME
SELECT * RENAME (period_end AS trade_date),
       round_even((close - pre_close) * 100, 0) / 100 + 0e0 AS change,
       round_even(if(pre_close = 0, 0, (close - pre_close) / pre_close * 100) * 100, 0) / 100 + 0e0 AS pct_chg
FROM surviving
