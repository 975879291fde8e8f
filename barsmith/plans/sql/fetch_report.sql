SELECT pull_id,
       count(*) AS total_codes,
       count(*) FILTER (len(items) > 0) AS succeeded_codes,
       count(*) FILTER (len(items) = 0) AS empty_codes,
       count(*) FILTER (items IS NULL) AS errored_codes,
       empty_codes + errored_codes AS failed_codes,
       coalesce(sum(len(items)), 0)::BIGINT AS rows_fetched,
       sum(calls)::BIGINT AS call_count
FROM $history_answers
GROUP BY pull_id
