WITH held AS (SELECT ts_code, trade_date FROM bar_store WHERE cycle = 'daily'),
history AS $universe_history,
universe AS (SELECT ts_code FROM $screened_universe)
SELECT ts_code,
       CASE WHEN ts_code NOT IN (FROM universe) THEN 'left_universe'
            WHEN last_stored IS NULL THEN 'never_loaded'
            WHEN last_quoted > last_stored THEN 'behind'
            WHEN first_missing IS NOT NULL THEN 'holes'
            ELSE 'current' END AS status,
       coalesce(stored_days, 0) AS stored_days, last_stored, last_quoted,
       coalesce(missing_days, 0) AS missing_days, first_missing
FROM (FROM universe UNION SELECT ts_code FROM held)
LEFT JOIN (SELECT ts_code, count(*) AS stored_days, max(trade_date) AS last_stored FROM held GROUP BY ALL)
USING (ts_code)
LEFT JOIN (SELECT ts_code, max(trade_date) AS last_quoted FROM history GROUP BY ALL) USING (ts_code)
LEFT JOIN (
    SELECT ts_code, count(*) AS missing_days, min(trade_date) AS first_missing
    FROM history ANTI JOIN held USING (ts_code, trade_date)
    GROUP BY ALL
) USING (ts_code)
