-- The stored bars after the quotes in `news` are upserted and the bars from each code's first of them on are rebuilt.
WITH inherited AS (WITH measured AS (FROM bar_store) FROM $finite_measures),
daily AS (
    SELECT * EXCLUDE (cycle) FROM inherited ANTI JOIN news USING (ts_code, trade_date) WHERE cycle = 'daily'
    UNION ALL BY NAME
    FROM news
),
rebuilt AS (
    FROM $bars_of_days bars
    WHERE trade_date >= (SELECT min(news.trade_date) FROM news WHERE news.ts_code = bars.ts_code)
)
FROM inherited ANTI JOIN rebuilt USING (ts_code, trade_date, cycle)
UNION ALL BY NAME
FROM rebuilt
