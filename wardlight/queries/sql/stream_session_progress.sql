-- The progress of each session once all events have arrived.
SELECT session_id, status, total_ips, completed_ips, failed_ips, total_vulnerabilities,
    100 * (completed_ips::DOUBLE + failed_ips) / nullif(total_ips, 0) AS percent_done,
    last_event_time
FROM $scan_session_state
JOIN (SELECT session_id, max(event_time) AS last_event_time FROM session_events GROUP BY ALL)
    USING (session_id)
