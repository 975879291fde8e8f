WITH failures AS (
    SELECT *, epoch_us(called_at) - lag(epoch_us(called_at))
           OVER (PARTITION BY pull_id, endpoint ORDER BY called_at) AS pause
    FROM vendor_replies
    WHERE error_text IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 60000000) OVER (PARTITION BY pull_id, endpoint ORDER BY called_at) AS outage
    FROM failures
)
SELECT pull_id, endpoint, min(called_at) AS started_at, max(called_at) AS ended_at, count(*) AS failure_count,
       count(DISTINCT ts_code) AS code_count
FROM numbered
GROUP BY pull_id, endpoint, outage
