SELECT pull_id, endpoint, min(called_at) AS started_at, max(called_at) AS ended_at, count(*) AS call_count,
       count(error_text) AS failure_count, avg(elapsed_ms) AS mean_ms, max(elapsed_ms) AS slowest_ms,
       max(calls_that_minute) AS peak_calls_per_minute
FROM (
    SELECT *, count(*) OVER (PARTITION BY pull_id, endpoint, date_trunc('minute', called_at)) AS calls_that_minute
    FROM vendor_replies
)
GROUP BY ALL
