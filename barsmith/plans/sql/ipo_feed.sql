WITH dated AS (
    SELECT row_id, ts_code, nullif(name, '') AS name, ipo_date, issue_date,
           nullif(nullif(nullif(COLUMNS(['amount', 'price', 'pe']), 'nan'), 'inf'), '-inf')
    FROM ipos
    WHERE ts_code[1] NOT IN ('8', '9')
)
FROM $parsed_dates
