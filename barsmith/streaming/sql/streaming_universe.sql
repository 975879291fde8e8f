SELECT ts_code, trade_date AS snapshot_date, name, industry, area, fullname
FROM $screened_universe universe
LEFT JOIN (SELECT ts_code, last(fullname ORDER BY row_id) AS fullname FROM $listing_feed GROUP BY ALL) USING (ts_code)
