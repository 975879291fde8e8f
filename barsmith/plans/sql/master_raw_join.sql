FROM $latest_fundamentals f
FULL JOIN (
    SELECT * EXCLUDE (row_id) RENAME (name AS name_1, area AS area_1, industry AS industry_1, list_date AS list_date_1)
    FROM $listing_feed QUALIFY row_id = max(row_id) OVER (PARTITION BY ts_code)
) l USING (ts_code)
FULL JOIN (SELECT * RENAME (name AS name_2) FROM $latest_name_change) n USING (ts_code)
FULL JOIN (
    SELECT * EXCLUDE (row_id) RENAME (name AS name_3, pe AS pe_1)
    FROM $ipo_feed QUALIFY row_id = max(row_id) OVER (PARTITION BY ts_code)
) i USING (ts_code)
FULL JOIN (
    SELECT * EXCLUDE (row_id) FROM $company_feed QUALIFY row_id = max(row_id) OVER (PARTITION BY ts_code)
) c USING (ts_code)
FULL JOIN (SELECT * RENAME (trade_date AS trade_date_1, amount AS amount_1) FROM $latest_quotes) q USING (ts_code)
