WITH chosen AS (
    SELECT first(row_id ORDER BY trade_date DESC NULLS LAST, row_id DESC) FROM $typed_fundamentals GROUP BY ts_code
),
compared AS (
    SELECT ts_code,
           unnest(['name', 'area', 'industry', 'list_date']) AS field,
           unnest([nullif(text, '') FOR text IN [f.name, f.area, f.industry, f.list_date]]) AS fundamentals_value,
           unnest([nullif(text, '') FOR text IN [l.name, l.area, l.industry, l.list_date]]) AS listings_value
    FROM fundamentals f JOIN (FROM listings QUALIFY row_id = max(row_id) OVER (PARTITION BY ts_code)) l USING (ts_code)
    WHERE f.row_id IN (FROM chosen) AND ts_code[1] <> '8'
)
SELECT *,
       CASE WHEN fundamentals_value IS NULL THEN 'only_listings'
            WHEN listings_value IS NULL THEN 'only_fundamentals'
            ELSE 'different' END AS kind
FROM compared
WHERE fundamentals_value IS DISTINCT FROM listings_value
