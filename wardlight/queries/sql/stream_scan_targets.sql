-- The target list once all snapshots have arrived.
SELECT identity_key, ip_address, activated_stake, peer.ts AS address_ts, state.ts AS state_ts
FROM $current_peers AS peer JOIN $current_state AS state USING (identity_key)
WHERE activated_stake >= 10000000000000
