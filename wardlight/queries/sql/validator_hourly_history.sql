-- One point per validator and hour.
SELECT identity_key, date_trunc('hour', ts) AS hour_start, count(*) AS samples,
    last(version ORDER BY ts) AS version, last(activated_stake ORDER BY ts) AS activated_stake,
    avg(skip_rate) FILTER (NOT isnan(skip_rate)) AS average_skip_rate,
    bool_or(is_delinquent IS TRUE) AS was_delinquent
FROM validators_state
GROUP BY ALL
