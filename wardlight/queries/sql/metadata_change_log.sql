-- The fields that differ from a validator's preceding snapshot.
SELECT identity_pubkey, ts, field_name, lag(new_value) OVER field AS old_value, new_value
FROM validator_info
UNPIVOT INCLUDE NULLS (
    new_value FOR field_name IN (name, details, website, icon_url, keybase_username)
)
WINDOW field AS (PARTITION BY identity_pubkey, field_name ORDER BY ts)
QUALIFY row_number() OVER field > 1 AND old_value IS DISTINCT FROM new_value
