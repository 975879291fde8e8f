SELECT *, count(*) OVER (PARTITION BY pull_id, ts_code) AS calls
FROM $reply_payloads
WHERE endpoint = 'daily' AND ts_code IS NOT NULL
QUALIFY call_id = max(call_id) OVER (PARTITION BY pull_id, ts_code)
