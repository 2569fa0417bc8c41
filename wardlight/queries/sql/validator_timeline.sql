-- The example validator's rows of three histories that touch the example range.
SELECT identity_key, kind, ts, valid_to, version, previous_version, samples, activated_stake,
    average_skip_rate, was_delinquent, ip_address, port, protocol, change
FROM (
    SELECT 'hour' AS kind, hour_start AS ts, * FROM $validator_hourly_history
    UNION ALL BY NAME SELECT 'version' AS kind, valid_from AS ts, * FROM $validator_version_history
    UNION ALL BY NAME SELECT 'port' AS kind, * FROM $open_port_history
)
WHERE identity_key = 'ExampLeNode111111111111111111111111111111111'
    AND ts < TIMESTAMPTZ '2025-03-19 00:00:00+00'
    AND if(
        kind = 'version',
        valid_to IS NULL OR valid_to > TIMESTAMPTZ '2025-03-05 06:00:00+00',
        ts >= TIMESTAMPTZ '2025-03-05 06:00:00+00'
    )
