WITH quoted AS (SELECT DISTINCT ts_code, trade_date FROM $typed_deliveries WHERE trade_date <= '2012-03-14'),
spans AS (SELECT *, lead(trade_date) OVER (PARTITION BY ts_code ORDER BY trade_date) AS resumed_on FROM quoted)
SELECT ts_code, min(day) AS first_missing, max(day) AS last_missing, count(*) AS missing_days, resumed_on
FROM spans JOIN (SELECT DISTINCT trade_date AS day FROM quoted)
  ON day > trade_date AND day < coalesce(resumed_on, DATE '9999-12-31')
GROUP BY ts_code, resumed_on
