SELECT pull_id, endpoint, ts_code FROM $history_answers WHERE items IS NULL
UNION ALL BY NAME
SELECT pull_id, endpoint, coalesce(max(page_offset + step), 0) AS page_offset
FROM (SELECT DISTINCT pull_id, endpoint FROM vendor_replies)
LEFT JOIN $reached_pages reached USING (pull_id, endpoint)
WHERE endpoint IN ('company_profiles', 'name_changes', 'ipos')
GROUP BY pull_id, endpoint
HAVING count(*) FILTER (len(items) = 0) = 0
