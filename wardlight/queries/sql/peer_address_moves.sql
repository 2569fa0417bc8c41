-- Address changes, with the nodes that had been seen on the new address before.
WITH moves AS (
    SELECT identity_key, ts AS moved_at, lag(ip_address) OVER own AS old_address,
        ip_address AS new_address, lag(ts) OVER own AS last_seen_at
    FROM gossip_peers
    WINDOW own AS (PARTITION BY identity_key ORDER BY ts)
    QUALIFY old_address <> new_address
), residents AS (
    SELECT ip_address, identity_key AS resident, min(ts) AS since FROM gossip_peers GROUP BY ALL
)
SELECT identity_key, moved_at, old_address, new_address, last_seen_at,
    count(*) FILTER (resident = identity_key) > 0 AS is_return,
    count(*) FILTER (resident <> identity_key) AS earlier_identities
FROM moves LEFT JOIN residents ON ip_address = new_address AND since < moved_at
GROUP BY ALL
