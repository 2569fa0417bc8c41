-- Each validator's newest state row.
SELECT * FROM validators_state QUALIFY ts = max(ts) OVER (PARTITION BY identity_key)
