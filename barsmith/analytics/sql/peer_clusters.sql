WITH RECURSIVE peers AS MATERIALIZED $correlated_peers,
links AS MATERIALIZED (
    SELECT ts_code, peer_code FROM peers WHERE correlation >= 0.4
    INTERSECT
    SELECT peer_code, ts_code FROM peers
),
reach AS (
    SELECT ts_code, industry, ts_code AS member FROM peers
    UNION
    SELECT reach.ts_code, industry, peer_code FROM reach JOIN links ON links.ts_code = member
)
SELECT ts_code, industry, min(member) AS cluster_code, count(*) AS cluster_size,
       (SELECT count(*) FROM links WHERE links.ts_code = reach.ts_code)::INT AS link_count
FROM reach
GROUP BY ts_code, industry
