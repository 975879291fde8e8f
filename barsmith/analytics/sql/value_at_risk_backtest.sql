WITH returns AS $daily_returns,
weights AS $capped_index_weights,
days AS (
    SELECT month_end, trade_date, trade_date <= month_end AS past
    FROM (SELECT DISTINCT month_end FROM weights), (SELECT DISTINCT trade_date FROM returns)
    WHERE trade_date <= last_day(month_end + 1)
    QUALIFY row_number() OVER (PARTITION BY month_end, past ORDER BY trade_date DESC) <= 250
),
losses AS (
    SELECT month_end, industry, trade_date, past, count(*) AS member_count, -sum(weight * coalesce(pct_chg, 0)) AS loss
    FROM weights JOIN days USING (month_end) LEFT JOIN returns USING (ts_code, trade_date)
    GROUP BY ALL
),
tails AS (
    SELECT month_end, industry, list(loss ORDER BY loss DESC)[:3] AS tail
    FROM losses WHERE past GROUP BY ALL HAVING count(*) = 250
)
SELECT month_end, industry, member_count, tail[3] AS value_at_risk, list_avg(tail) AS expected_shortfall,
       count(*) FILTER (NOT past)::INT AS test_days, count(*) FILTER (NOT past AND loss - tail[3] > 1e-9)::INT AS breaches
FROM losses JOIN tails USING (month_end, industry)
GROUP BY ALL
