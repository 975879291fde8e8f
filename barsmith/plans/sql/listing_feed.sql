WITH dated AS (
    SELECT row_id, ts_code, nullif(COLUMNS(* EXCLUDE (row_id, ts_code)), '') FROM listings WHERE ts_code[1] <> '8'
)
FROM $parsed_dates
