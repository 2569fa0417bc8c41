-- The metadata history after the upsert.
WITH fresh AS $new_info_rows
SELECT * FROM validator_info ANTI JOIN fresh USING (identity_pubkey, ts)
UNION ALL
SELECT * EXCLUDE (file_id) FROM fresh
