-- Delinquent rows, grouped by the first healthy row after them.
WITH followed AS (
    SELECT *, min(ts) FILTER (is_delinquent IS NOT TRUE)
        OVER (PARTITION BY identity_key ORDER BY ts DESC) AS recovered_at
    FROM validators_state
)
SELECT identity_key, min(ts) AS started_at, max(ts) AS last_delinquent_at, recovered_at,
    count(*) AS samples,
    (epoch_us(recovered_at) - epoch_us(min(ts))) // 1000000 AS duration_seconds,
    max(activated_stake) AS peak_stake
FROM followed
WHERE is_delinquent
GROUP BY identity_key, recovered_at
