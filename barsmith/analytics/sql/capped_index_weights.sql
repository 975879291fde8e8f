-- The scale is raised step by step: each step caps the members above the cap and shares out what is left.
WITH RECURSIVE members AS MATERIALIZED (
    SELECT month_end, ts_code, industry, CMV / sum(CMV) OVER peers AS raw_weight,
           greatest(0.15, 1 / count(*) OVER peers) AS cap
    FROM $point_in_time_universe
    WHERE industry IS NOT NULL AND CMV > 0
    WINDOW peers AS (PARTITION BY month_end, industry)
),
scales AS (
    SELECT DISTINCT month_end, industry, 0 AS step, 1e0 AS scale FROM members
    UNION ALL
    SELECT month_end, industry, step + 1,
           coalesce((1 - sum(if(scale * raw_weight >= cap, cap, 0)))
               / sum(raw_weight) FILTER (scale * raw_weight < cap), scale)
    FROM scales JOIN members USING (month_end, industry)
    WHERE step < 8
    GROUP BY month_end, industry, step, scale
)
SELECT month_end, ts_code, industry, raw_weight, least(cap, scale * raw_weight) AS weight
FROM members JOIN scales USING (month_end, industry)
WHERE step = 8
