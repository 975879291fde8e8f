FROM $current_quotes
WHERE trade_date BETWEEN '2010-01-01' AND '2012-03-14' AND ts_code IN (SELECT ts_code FROM $screened_universe)
