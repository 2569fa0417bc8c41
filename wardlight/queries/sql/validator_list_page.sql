-- The second page of ten targets, by falling stake.
SELECT row_number() OVER (ORDER BY target.activated_stake DESC, identity_key) AS list_position,
    identity_key, ip_address, coalesce(nullif(name, ''), 'Unnamed Validator') AS display_name,
    version, target.activated_stake, security_score, count(*) OVER () AS total_rows
FROM $scan_targets AS target
JOIN $current_state USING (identity_key)
LEFT JOIN $latest_security_scores USING (ip_address, identity_key)
LEFT JOIN $current_info ON identity_pubkey = identity_key
QUALIFY list_position BETWEEN 11 AND 20
