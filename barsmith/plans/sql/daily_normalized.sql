SELECT * EXCLUDE (row_id)
FROM $current_deliveries quotes
JOIN (SELECT ts_code, trade_date, count(DISTINCT row_id) AS deliveries FROM $typed_deliveries GROUP BY ALL) counts
USING (ts_code, trade_date)
