WITH inputs AS (
    SELECT 'daily_quotes' AS feed, count(*) AS rows_read, count(*) FILTER (ts_code[1] IN ('8', '9')) AS rows_excluded
    FROM daily_quotes
    UNION ALL SELECT 'fundamentals', count(*), count(*) FILTER (ts_code[1] = '8') FROM fundamentals
    UNION ALL SELECT 'listings', count(*), count(*) FILTER (ts_code[1] = '8') FROM listings
    UNION ALL SELECT 'company_profiles', count(*), count(*) FILTER (ts_code[1] = '8') FROM company_profiles
    UNION ALL SELECT 'name_changes', count(*), count(*) FILTER (ts_code[1] IN ('T', 'A', '9', '8', '7'))
    FROM name_changes
    UNION ALL SELECT 'ipos', count(*), count(*) FILTER (ts_code[1] IN ('8', '9')) FROM ipos
),
outputs AS (
    SELECT 'daily_quotes' AS feed, ts_code FROM $latest_quotes
    UNION ALL SELECT 'fundamentals', ts_code FROM $latest_fundamentals
    UNION ALL SELECT 'listings', ts_code FROM $listing_feed
    UNION ALL SELECT 'company_profiles', ts_code FROM $company_feed
    UNION ALL SELECT 'name_changes', ts_code FROM $latest_name_change
    UNION ALL SELECT 'ipos', ts_code FROM $ipo_feed
)
SELECT feed, rows_read, rows_excluded, count(ts_code) AS rows_written, count(DISTINCT ts_code) AS codes_written
FROM inputs LEFT JOIN outputs USING (feed)
GROUP BY ALL
