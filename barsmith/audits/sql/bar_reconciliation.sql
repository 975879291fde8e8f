WITH bars AS (WITH measured AS (FROM bar_store) FROM $finite_measures),
daily AS (SELECT * EXCLUDE (cycle) FROM bars WHERE cycle = 'daily'),
sides AS (
    SELECT side, ts_code, trade_date, cycle,
           [open, high, low, close, pre_close, change, pct_chg, vol, amount] AS figures
    FROM (SELECT 'stored' AS side, * FROM bars UNION ALL BY NAME SELECT 'expected' AS side, * FROM $bars_of_days)
    WHERE cycle IN ('weekly', 'monthly', 'quarterly', 'yearly')
),
paired AS (
    SELECT ts_code, trade_date, cycle, any_value(figures) FILTER (side = 'stored') AS held,
           any_value(figures) FILTER (side = 'expected') AS expected
    FROM sides
    GROUP BY ALL
),
compared AS (
    SELECT *, array_to_string(list_filter(
        ['open', 'high', 'low', 'close', 'pre_close', 'change', 'pct_chg', 'vol', 'amount'],
        lambda name, i: (held[i] IS NULL) <> (expected[i] IS NULL) OR abs(held[i] - expected[i]) > 0.005
    ), ',') AS apart
    FROM paired
)
SELECT ts_code, trade_date, cycle,
       CASE WHEN held IS NULL THEN 'missing' WHEN expected IS NULL THEN 'orphan'
            WHEN apart <> '' THEN 'differs' END AS finding,
       if(finding = 'differs', apart, NULL) AS differing, held[4] AS stored_close, expected[4] AS expected_close
FROM compared
WHERE finding IS NOT NULL
