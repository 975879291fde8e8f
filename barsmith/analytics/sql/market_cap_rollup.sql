WITH master AS (
    SELECT ts_code, area, coalesce(industry, '(none)') AS industry, pb, TMC, CMV
    FROM $screened_universe universe JOIN $market_caps caps USING (ts_code)
)
SELECT ['area_industry', 'area', 'industry', 'all'][1 + grouping(area, industry)] AS grouped_by,
       coalesce(area, '(all)') AS area, coalesce(industry, '(all)') AS industry,
       count(*) AS code_count, count(TMC) AS priced_count,
       coalesce(sum(TMC), 0) AS tmc_sum, coalesce(sum(CMV), 0) AS cmv_sum,
       median(pb) FILTER (pb > 0) AS median_pb,
       first(ts_code ORDER BY TMC DESC, ts_code) FILTER (TMC IS NOT NULL) AS largest_code
FROM master
GROUP BY CUBE (area, industry)
HAVING code_count > 0
