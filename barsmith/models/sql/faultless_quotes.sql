SELECT ts_code, trade_date FROM $current_quotes
EXCEPT
SELECT ts_code, trade_date FROM $quote_quality_audit
