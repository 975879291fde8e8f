WITH versions AS (
    SELECT DISTINCT *, [open, high, low, close, pre_close, change, pct_chg, vol, amount] AS figures
    FROM $typed_deliveries
    WHERE trade_date IS NOT NULL
),
compared AS (
    SELECT *, lag(figures, 1, figures) OVER (PARTITION BY ts_code, trade_date ORDER BY row_id)
           IS DISTINCT FROM figures AS revised
    FROM versions
)
SELECT ts_code, trade_date, count(*) AS deliveries, count(*) FILTER (revised) AS revisions,
       first(close ORDER BY row_id) AS first_close, last(close ORDER BY row_id) AS last_close,
       ((arg_max(pulled_at, row_id) FILTER (revised))::DATE - trade_date)::INT AS days_to_last_revision
FROM compared
GROUP BY ts_code, trade_date
HAVING revisions > 0
