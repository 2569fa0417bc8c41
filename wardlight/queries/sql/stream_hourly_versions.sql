-- Samples and validators per hour and version.
SELECT date_trunc('hour', ts) AS hour_start, coalesce(version, 'unknown') AS version,
    count(*) AS samples, count(*) FILTER (is_delinquent) AS delinquent_samples,
    count(DISTINCT identity_key) AS validators
FROM validators_state
GROUP BY ALL
