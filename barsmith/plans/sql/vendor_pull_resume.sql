-- A paged feed is walked call by call: a failure ends the attempt, and the next one asks for the same page.
WITH RECURSIVE answers AS (
    SELECT attempt, pull_id, endpoint, if(endpoint = 'daily', ts_code, page_offset::VARCHAR) AS asked,
           first(len(items) ORDER BY if(attempt = 1, call_id, -call_id)) AS item_count
    FROM $reply_payloads, range(1, 4) attempts(attempt)
    GROUP BY ALL
),
feeds AS (
    SELECT pull_id, endpoint, if(max(page_limit) > 0, max(page_limit), 5000) AS step FROM vendor_replies GROUP BY ALL
),
walk(attempt, pull_id, endpoint, step, asked) AS (
    SELECT 1::BIGINT, pull_id, endpoint, step, '0' FROM feeds WHERE endpoint <> 'daily'
    UNION ALL
    SELECT attempt + (item_count IS NULL)::INT, pull_id, endpoint, step,
           if(item_count IS NULL, asked, (asked::BIGINT + step)::VARCHAR)
    FROM walk LEFT JOIN answers USING (attempt, pull_id, endpoint, asked)
    WHERE item_count > 0 OR item_count IS NULL AND attempt < 3
),
histories AS (FROM answers WHERE endpoint = 'daily' AND asked IS NOT NULL),
calls AS (
    SELECT * EXCLUDE (step) FROM walk LEFT JOIN answers USING (attempt, pull_id, endpoint, asked)
    UNION ALL BY NAME
    (FROM histories QUALIFY attempt <= coalesce(min(attempt) FILTER (item_count > 0) OVER (PARTITION BY pull_id), 3))
),
counts AS (
    SELECT attempt, pull_id, endpoint, count(asked) AS requests, count(asked) - count(item_count) AS failures,
           coalesce(sum(item_count), 0) AS items, bool_or(if(endpoint = 'daily', item_count > 0, item_count = 0)) AS ended
    FROM (FROM feeds, range(1, 4) attempts(attempt)) LEFT JOIN calls USING (attempt, pull_id, endpoint)
    GROUP BY ALL
)
SELECT attempt::INT AS attempt, pull_id, endpoint, requests, failures, (sum(items) OVER so_far)::BIGINT AS rows_landed,
       coalesce(bool_or(ended) OVER so_far, false) AS finished
FROM counts
WINDOW so_far AS (PARTITION BY pull_id, endpoint ORDER BY attempt)
