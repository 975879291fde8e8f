WITH figures AS (
    SELECT trade_date, ts_code, industry, factor, value
    FROM (UNPIVOT $fundamentals_snapshots ON pb, profit_yoy, npr, total_assets INTO NAME factor VALUE value)
    WHERE industry IS NOT NULL
),
bounds AS (
    SELECT trade_date, factor, list(value ORDER BY value)[1 + count(*) // 100] AS low,
           list(value ORDER BY value DESC)[1 + count(*) // 100] AS high
    FROM figures
    GROUP BY trade_date, factor
),
held AS (SELECT *, least(greatest(value, low), high) AS clipped FROM figures JOIN bounds USING (trade_date, factor))
SELECT trade_date, ts_code, factor, industry, clipped,
       CASE WHEN count(DISTINCT clipped) OVER peers > 1
            THEN (clipped - avg(clipped) OVER peers) / stddev_samp(clipped) OVER peers END AS score
FROM held
WINDOW peers AS (PARTITION BY trade_date, factor, industry)
