SELECT * EXCLUDE (row_id, pulled_at) FROM $current_deliveries
