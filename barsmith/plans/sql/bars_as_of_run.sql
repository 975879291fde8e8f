-- The bars that a refresh writes on the `run_date` of the one-row table `run`.
WITH candidates AS (
    FROM $typed_fundamentals
    WHERE trade_date <= (FROM run)
    QUALIFY row_number() OVER (PARTITION BY ts_code ORDER BY trade_date DESC, row_id DESC) = 1
),
daily AS (
    SELECT * EXCLUDE (row_id, pulled_at)
    FROM $typed_deliveries
    WHERE pulled_at::DATE <= (FROM run) AND trade_date BETWEEN '2010-01-01' AND (FROM run)
      AND length(ts_code) <= 10 AND ts_code IN (SELECT ts_code FROM $passing_screens)
    QUALIFY row_number() OVER (PARTITION BY ts_code, trade_date ORDER BY row_id DESC) = 1
)
SELECT *, (FROM run) AS run_date FROM $bars_of_days
