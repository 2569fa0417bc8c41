-- The newest matching row of the first validators with a matching name.
SELECT * FROM validator_info
WHERE regexp_matches(lower(name), 'st.k', 's')
QUALIFY ts = max(ts) OVER (PARTITION BY identity_pubkey)
ORDER BY identity_pubkey LIMIT 50
