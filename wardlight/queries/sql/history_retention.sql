-- What each day keeps and archives when the days before 15 March shrink to their closing snapshots.
WITH history AS (
    SELECT 'gossip_peers' AS table_name, [identity_key] AS subject, ts FROM gossip_peers
    UNION ALL SELECT 'validators_state', [identity_key], ts FROM validators_state
    UNION ALL SELECT 'validator_info', [identity_pubkey], ts FROM validator_info
    UNION ALL SELECT 'ip_open_ports', [ip_address, identity_key], ts FROM ip_open_ports
    UNION ALL SELECT 'vulnerability_scans', [ip_address, identity_key], ts FROM vulnerability_scans
    UNION ALL SELECT 'security_scores', [ip_address, identity_key], ts FROM security_scores
), judged AS (
    SELECT *, ts::DATE >= DATE '2025-03-15'
        OR ts = max(ts) OVER (PARTITION BY table_name, subject, ts::DATE) AS kept
    FROM history
)
SELECT table_name, ts::DATE AS snapshot_date, count(*) FILTER (kept) AS kept_rows,
    count(*) FILTER (NOT kept) AS archived_rows, count(DISTINCT subject) FILTER (kept) AS subjects,
    min(ts) FILTER (kept) AS first_kept_ts, max(ts) FILTER (NOT kept) AS last_archived_ts
FROM judged
GROUP BY ALL
