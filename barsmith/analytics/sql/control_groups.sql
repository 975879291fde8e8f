WITH RECURSIVE parties AS MATERIALIZED (
    SELECT ts_code, nullif(party, '') AS party
    FROM (
        SELECT ts_code, last(act_name ORDER BY row_id) AS party FROM listings GROUP BY ALL
        UNION SELECT ts_code, last(chairman ORDER BY row_id) FROM company_profiles GROUP BY ALL
        UNION SELECT ts_code, last(manager ORDER BY row_id) FROM company_profiles GROUP BY ALL
    )
),
reach AS (
    SELECT ts_code, ts_code AS member FROM parties
    UNION
    SELECT reach.ts_code, other.ts_code
    FROM reach JOIN parties own ON own.ts_code = member JOIN parties other ON other.party = own.party
)
SELECT reach.ts_code, min(member) AS group_code, count(DISTINCT member) AS group_size,
       count(DISTINCT party) AS party_count
FROM reach JOIN parties ON parties.ts_code = member
GROUP BY ALL
