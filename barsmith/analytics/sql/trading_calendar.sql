WITH daily AS (
    SELECT trade_date, count(DISTINCT ts_code) AS code_count
    FROM $typed_deliveries WHERE trade_date IS NOT NULL GROUP BY ALL
),
labelled AS (
    SELECT trade_date, code_count,
           max(period_end) FILTER (cycle = 'weekly') AS week_end,
           max(period_end) FILTER (cycle = 'monthly') AS month_end,
           max(period_end) FILTER (cycle = 'quarterly') AS quarter_end,
           max(period_end) FILTER (cycle = 'yearly') AS year_end
    FROM $days_in_periods
    GROUP BY ALL
)
SELECT *,
       (row_number() OVER (ORDER BY trade_date))::INT AS day_no,
       lag(trade_date) OVER (ORDER BY trade_date) AS prev_date,
       trade_date = max(trade_date) OVER (PARTITION BY week_end) AS last_of_week,
       trade_date = max(trade_date) OVER (PARTITION BY month_end) AS last_of_month
FROM labelled
