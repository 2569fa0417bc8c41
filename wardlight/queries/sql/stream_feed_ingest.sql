-- The rows of the three feed tables in brief, once all files have arrived.
SELECT 'gossip' AS feed, identity_key, ts, file_id, ip_address AS content FROM $new_peer_rows
UNION ALL
SELECT 'validators', identity_key, ts, file_id, activated_stake::VARCHAR FROM $new_state_rows
UNION ALL
SELECT 'metadata', identity_pubkey, ts, file_id, name FROM $new_info_rows
