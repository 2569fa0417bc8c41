-- Each created session with the last values that its updates gave.
WITH created AS (
    SELECT session_id, scan_type, event_time AS start_time, total_ips, max_threads
    FROM session_events WHERE kind = 'create'
    QUALIFY 1 = row_number() OVER (PARTITION BY session_id ORDER BY event_time, event_id)
), updated AS (
    SELECT session_id,
        max(event_time) FILTER (status IN ('completed', 'failed', 'cancelled')) AS end_time,
        any_value(completed_ips ORDER BY event_time DESC, event_id DESC) AS completed,
        any_value(failed_ips ORDER BY event_time DESC, event_id DESC) AS failed,
        any_value(total_vulnerabilities ORDER BY event_time DESC, event_id DESC) AS found,
        any_value(status ORDER BY event_time DESC, event_id DESC) AS last_status
    FROM session_events WHERE kind = 'update' GROUP BY ALL
)
SELECT session_id, scan_type, start_time, end_time, total_ips,
    coalesce(completed, 0) AS completed_ips, coalesce(failed, 0) AS failed_ips,
    coalesce(found, 0) AS total_vulnerabilities,
    '{"scan_type":' || to_json(scan_type) || ',"max_threads":' || max_threads || '}'
        AS scan_parameters,
    coalesce(last_status, 'running') AS status
FROM created LEFT JOIN updated USING (session_id)
