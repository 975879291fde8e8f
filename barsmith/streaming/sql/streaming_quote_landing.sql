SELECT DISTINCT * EXCLUDE (row_id, pulled_at) FROM $typed_deliveries WHERE trade_date IS NOT NULL
