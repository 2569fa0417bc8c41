-- Each node's newest gossip row.
SELECT * FROM gossip_peers QUALIFY ts = max(ts) OVER (PARTITION BY identity_key)
