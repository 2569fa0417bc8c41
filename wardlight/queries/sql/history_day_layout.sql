-- What each day of each history table holds.
SELECT table_name, ts::DATE AS snapshot_date, count(*) AS row_count,
    count(DISTINCT identity_key) AS identities, min(ts) AS first_ts, max(ts) AS last_ts
FROM (
    SELECT 'gossip_peers' AS table_name, identity_key, ts FROM gossip_peers
    UNION ALL SELECT 'validators_state', identity_key, ts FROM validators_state
    UNION ALL SELECT 'validator_info', identity_pubkey, ts FROM validator_info
    UNION ALL SELECT 'ip_open_ports', identity_key, ts FROM ip_open_ports
    UNION ALL SELECT 'vulnerability_scans', identity_key, ts FROM vulnerability_scans
    UNION ALL SELECT 'security_scores', identity_key, ts FROM security_scores
)
GROUP BY ALL
