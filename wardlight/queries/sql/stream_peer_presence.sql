-- The periods of each node's sightings, broken by gaps of more than six hours.
WITH gaps AS (
    SELECT identity_key, ts,
        ts > lag(ts) OVER (PARTITION BY identity_key ORDER BY ts) + INTERVAL 6 HOUR AS after_gap
    FROM gossip_peers
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY identity_key ORDER BY ts) AS period
    FROM gaps
)
SELECT identity_key, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS sightings
FROM numbered
GROUP BY identity_key, period
