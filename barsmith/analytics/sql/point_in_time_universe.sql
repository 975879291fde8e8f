WITH months AS (
    SELECT ts_code, last_day(trade_date) AS month_end, arg_max(close, trade_date) AS close
    FROM $current_quotes
    WHERE close IS NOT NULL
    GROUP BY ALL
),
candidates AS (
    SELECT month_end, close, known.*
    FROM months ASOF JOIN $fundamentals_snapshots known ON known.ts_code = months.ts_code AND month_end >= trade_date
)
SELECT month_end, ts_code, name, industry, area, close,
       round_even(total_share * close * 10, 0) / 10 AS TMC,
       round_even(float_share * close * 10, 0) / 10 AS CMV
FROM $passing_screens
