-- Runs of one version, found as islands of equal row number difference.
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY identity_key ORDER BY ts)
        - row_number() OVER (PARTITION BY identity_key, version ORDER BY ts) AS island
    FROM validators_state WHERE version IS NOT NULL
), runs AS (
    SELECT identity_key, version, min(ts) AS valid_from, count(*) AS samples
    FROM islands GROUP BY identity_key, version, island
)
SELECT identity_key, valid_from, lead(valid_from) OVER own AS valid_to, version,
    lag(version) OVER own AS previous_version, samples
FROM runs
WINDOW own AS (PARTITION BY identity_key ORDER BY valid_from)
