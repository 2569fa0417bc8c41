-- The state history after the upsert, without NaN.
WITH fresh AS $new_state_rows
SELECT * REPLACE (if(isnan(skip_rate), NULL, skip_rate) AS skip_rate)
FROM validators_state ANTI JOIN fresh USING (identity_key, ts)
UNION ALL
SELECT * EXCLUDE (file_id) FROM fresh
