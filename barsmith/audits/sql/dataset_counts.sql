SELECT dataset, count(*) AS row_count, count(DISTINCT ts_code) AS code_count
FROM (
    SELECT 'daily_quotes' AS dataset, ts_code FROM daily_quotes
    UNION ALL SELECT 'fundamentals', ts_code FROM fundamentals
    UNION ALL SELECT 'listings', ts_code FROM listings
    UNION ALL SELECT 'company_profiles', ts_code FROM company_profiles
    UNION ALL SELECT 'name_changes', ts_code FROM name_changes
    UNION ALL SELECT 'ipos', ts_code FROM ipos
    UNION ALL SELECT 'bar_store', ts_code FROM bar_store
    UNION ALL SELECT 'bar_files', ts_code FROM bar_files
    UNION ALL SELECT 'vendor_replies', ts_code FROM vendor_replies
)
GROUP BY ALL
