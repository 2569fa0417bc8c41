-- The holders of vote accounts that have had several.
WITH holders AS (
    SELECT vote_account, identity_key, min(ts) AS first_seen, max(ts) AS last_seen
    FROM validators_state WHERE length(vote_account) > 0 GROUP BY ALL
)
SELECT vote_account, identity_key, (row_number() OVER turn)::INT AS holder_no,
    first_seen, last_seen, lag(identity_key) OVER turn AS previous_identity
FROM holders
WINDOW turn AS (PARTITION BY vote_account ORDER BY first_seen, identity_key)
QUALIFY count(*) OVER (PARTITION BY vote_account) > 1
