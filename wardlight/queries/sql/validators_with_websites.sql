-- Each validator's newest row that has a website.
SELECT * FROM validator_info
WHERE length(website) > 0
QUALIFY ts = max(ts) OVER (PARTITION BY identity_pubkey)
