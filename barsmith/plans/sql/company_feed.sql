WITH dated AS (
    SELECT row_id, ts_code, employees, if(isfinite(reg_capital), reg_capital, NULL) AS reg_capital,
           nullif(COLUMNS(* EXCLUDE (row_id, ts_code, employees, reg_capital)), '')
    FROM company_profiles
    WHERE ts_code[1] <> '8'
)
FROM $parsed_dates
