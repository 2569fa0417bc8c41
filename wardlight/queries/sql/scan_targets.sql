-- Validators whose newest state has enough stake, at their newest address.
SELECT identity_key, ip_address, activated_stake
FROM $current_peers JOIN $current_state USING (identity_key)
WHERE activated_stake >= 10000000000000
