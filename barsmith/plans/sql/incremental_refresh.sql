WITH news AS (
    SELECT * EXCLUDE (row_id, pulled_at)
    FROM $typed_deliveries
    WHERE pulled_at >= '2012-02-23' AND trade_date >= '2010-01-01' AND ts_code IN (SELECT ts_code FROM bar_store)
    QUALIFY row_number() OVER (PARTITION BY ts_code, trade_date ORDER BY row_id DESC) = 1
)
FROM $store_with_quotes_applied
