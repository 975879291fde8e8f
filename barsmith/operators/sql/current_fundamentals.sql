SELECT * EXCLUDE (row_id)
FROM $typed_fundamentals
QUALIFY row_number() OVER (PARTITION BY ts_code ORDER BY trade_date DESC NULLS LAST, row_id DESC) = 1
