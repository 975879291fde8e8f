-- Each run rebuilds all bars from the days known by then. While it does, its date is put in front of the code.
WITH pulls AS (SELECT pull_id, min(called_at)::DATE AS pulled_on FROM vendor_replies WHERE endpoint = 'daily' GROUP BY ALL),
known AS (
    FROM $keyed_fetch JOIN pulls USING (pull_id)
    JOIN (SELECT DISTINCT pulled_on AS run_date FROM pulls) ON pulled_on <= run_date
    WHERE trade_date BETWEEN '2010-01-01' AND pulled_on
      AND length(ts_code) <= 10 AND ts_code IN (SELECT ts_code FROM $screened_universe)
    QUALIFY row_number() OVER (
        PARTITION BY run_date, ts_code, trade_date ORDER BY pulled_on DESC, pull_id DESC, item_no DESC
    ) = 1
),
sourced AS (SELECT * EXCLUDE (item_no, pulled_on, run_date) REPLACE (run_date || ts_code AS ts_code) FROM known),
daily AS (SELECT * EXCLUDE (pull_id) FROM sourced),
written AS (SELECT *, 'daily' AS cycle FROM sourced UNION ALL BY NAME FROM $bars_of_days WHERE cycle <> 'daily'),
latest AS (FROM written QUALIFY ts_code = max(ts_code) OVER (PARTITION BY ts_code[11:], trade_date, cycle))
SELECT * REPLACE (ts_code[11:] AS ts_code) FROM latest
