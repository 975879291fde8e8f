WITH judged AS (
    SELECT ts_code, trade_date,
           CASE WHEN area IS NULL THEN 'no_area' WHEN name IS NULL THEN 'no_name'
                WHEN contains(name, 'ST') THEN 'flagged'
           END AS failure
    FROM $fundamentals_snapshots
    WHERE ts_code[1] IN ('6', '3', '0') AND ts_code[:2] <> '68'
)
SELECT passed.ts_code, min(passed.trade_date) AS first_date, max(passed.trade_date) AS last_date, count(*) AS snapshots,
       failed.trade_date AS exit_date, failed.failure AS exit_reason
FROM (FROM judged WHERE failure IS NULL) passed
ASOF LEFT JOIN (FROM judged WHERE failure IS NOT NULL) failed
  ON passed.ts_code = failed.ts_code AND passed.trade_date < failed.trade_date
GROUP BY ALL
