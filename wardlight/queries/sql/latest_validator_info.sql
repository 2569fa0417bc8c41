-- The current metadata of the first validators in key order.
SELECT * FROM $current_info ORDER BY identity_pubkey LIMIT 20
