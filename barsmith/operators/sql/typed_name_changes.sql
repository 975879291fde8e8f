WITH dated AS (
    SELECT * REPLACE (nullif(name, '') AS name, nullif(change_reason, '') AS change_reason) FROM name_changes
)
FROM $parsed_dates
