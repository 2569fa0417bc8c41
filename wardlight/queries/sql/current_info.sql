-- Each validator's newest metadata row.
SELECT * FROM validator_info QUALIFY ts = max(ts) OVER (PARTITION BY identity_pubkey)
