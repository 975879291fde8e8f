-- The pages that each paged pull reaches, walking from offset 0 until a page is empty or missing.
WITH RECURSIVE pages AS (
    SELECT *, max(page_limit) OVER (PARTITION BY pull_id, endpoint) AS step
    FROM $reply_payloads
    WHERE page_limit > 0 AND items IS NOT NULL
    QUALIFY call_id = max(call_id) OVER (PARTITION BY pull_id, endpoint, page_offset)
),
reached AS (
    FROM pages WHERE page_offset = 0
    UNION ALL
    SELECT pages.*
    FROM reached JOIN pages USING (pull_id, endpoint)
    WHERE len(reached.items) > 0 AND pages.page_offset = reached.page_offset + reached.step
)
FROM reached
