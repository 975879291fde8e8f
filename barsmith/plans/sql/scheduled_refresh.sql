FROM (
    (WITH run AS (SELECT DATE '2011-06-15' AS run_date) FROM $bars_as_of_run)
    UNION ALL (WITH run AS (SELECT DATE '2011-12-30' AS run_date) FROM $bars_as_of_run)
    UNION ALL (WITH run AS (SELECT DATE '2012-03-14' AS run_date) FROM $bars_as_of_run)
)
QUALIFY run_date = max(run_date) OVER (PARTITION BY ts_code, trade_date, cycle)
