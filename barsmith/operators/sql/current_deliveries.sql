FROM $typed_deliveries
WHERE trade_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ts_code, trade_date ORDER BY row_id DESC) = 1
