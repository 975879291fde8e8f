WITH days AS (
    SELECT *, CASE WHEN pct_chg >= 9.9 THEN 'up' WHEN pct_chg <= -9.9 THEN 'down' END AS direction,
           row_number() OVER code AS day_no, lead(pct_chg) OVER code AS next_move
    FROM $current_quotes
    WINDOW code AS (PARTITION BY ts_code ORDER BY trade_date)
),
runs AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY ts_code, direction ORDER BY trade_date) AS run
    FROM days
    WHERE direction IS NOT NULL
)
SELECT ts_code, min(trade_date) AS first_date, max(trade_date) AS last_date, direction, count(*) AS day_count,
       product(1 + pct_chg / 100) AS growth, last(next_move ORDER BY trade_date) AS next_pct_chg
FROM runs
GROUP BY ts_code, direction, run
HAVING day_count >= 2
