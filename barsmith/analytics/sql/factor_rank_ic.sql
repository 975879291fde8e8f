WITH pairs AS (
    SELECT month_end, factor, value, round(growth, 8) AS growth
    FROM (UNPIVOT $growth_after_snapshots ON pb, profit_yoy, npr, total_assets INTO NAME factor VALUE value)
),
ranks AS (
    SELECT month_end, factor,
           (rank() OVER by_value + count(*) OVER by_value) / 2 AS value_rank,
           (rank() OVER by_growth + count(*) OVER by_growth) / 2 AS growth_rank
    FROM pairs
    WINDOW by_value AS (PARTITION BY month_end, factor ORDER BY value),
           by_growth AS (PARTITION BY month_end, factor ORDER BY growth)
)
SELECT month_end, factor, count(*) AS code_count, corr(value_rank, growth_rank) AS rank_ic
FROM ranks
GROUP BY ALL
HAVING code_count >= 20 AND count(DISTINCT value_rank) > 1 AND count(DISTINCT growth_rank) > 1
