WITH dated AS (
    SELECT row_id, ts_code, trade_date, list_date, holder_num,
           nullif(COLUMNS(['name', 'industry', 'area']), ''),
           nullif(nullif(nullif(
               COLUMNS(* EXCLUDE (row_id, ts_code, trade_date, list_date, holder_num, name, industry, area)),
               'nan'), 'inf'), '-inf')
    FROM fundamentals
)
FROM $parsed_dates
