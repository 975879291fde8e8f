WITH excesses AS (
    SELECT ts_code, trade_date, dense_rank() OVER (ORDER BY trade_date) AS day_no,
           pct_chg - avg(pct_chg) OVER (PARTITION BY trade_date) AS excess
    FROM $daily_returns
),
calendar AS (SELECT DISTINCT trade_date, day_no FROM excesses),
announcements AS (
    SELECT ts_code, ann_date, change_reason, min(day_no) AS day_zero
    FROM $typed_name_changes changes JOIN calendar ON trade_date >= ann_date
    WHERE change_reason IS NOT NULL AND ann_date >= (SELECT min(trade_date) FROM calendar)
    GROUP BY ALL
),
offsets AS (
    SELECT change_reason, (day_no - day_zero)::INT AS day_offset, count(*) AS event_count, avg(excess) AS mean_excess
    FROM announcements JOIN excesses USING (ts_code)
    WHERE day_no - day_zero BETWEEN -5 AND 10
    GROUP BY ALL
)
SELECT *, sum(mean_excess) OVER (PARTITION BY change_reason ORDER BY day_offset) AS cumulative_excess FROM offsets
