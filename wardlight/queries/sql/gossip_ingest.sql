-- The peer history after the upsert.
WITH fresh AS $new_peer_rows
SELECT * FROM gossip_peers ANTI JOIN fresh USING (identity_key, ts)
UNION ALL
SELECT * EXCLUDE (file_id) FROM fresh
