WITH codes AS (
    SELECT ts_code, count(*)::INT AS feed_count
    FROM (
        SELECT DISTINCT ts_code FROM daily_quotes
        UNION ALL SELECT DISTINCT ts_code FROM fundamentals
        UNION ALL SELECT DISTINCT ts_code FROM listings
        UNION ALL SELECT DISTINCT ts_code FROM company_profiles
        UNION ALL SELECT DISTINCT ts_code FROM name_changes
        UNION ALL SELECT DISTINCT ts_code FROM ipos
    )
    GROUP BY ALL
)
SELECT codes.ts_code, feed_count,
       CASE WHEN codes.ts_code[1] NOT IN ('6', '3', '0') OR codes.ts_code[:2] = '68' THEN 'board'
            WHEN known.ts_code IS NULL THEN 'no_fundamentals'
            WHEN area IS NULL THEN 'no_area'
            WHEN name IS NULL THEN 'no_name'
            WHEN contains(name, 'ST') THEN 'flagged'
            ELSE 'kept' END AS verdict
FROM codes LEFT JOIN $current_fundamentals known ON known.ts_code = codes.ts_code
