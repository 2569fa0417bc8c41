-- Planned, used and remaining seconds of each session.
WITH threads AS (
    SELECT session_id, first(max_threads ORDER BY event_time, event_id) AS max_threads
    FROM session_events WHERE kind = 'create' GROUP BY ALL
)
SELECT session_id, status, total_ips, completed_ips::BIGINT + failed_ips AS done_ips,
    45 * total_ips::DOUBLE / nullif(max_threads, 0) AS planned_seconds,
    (epoch_us(last_event_time) - epoch_us(start_time)) / 1e6 AS elapsed_seconds,
    elapsed_seconds / nullif(done_ips, 0) AS seconds_per_ip,
    if(
        status IN ('completed', 'failed', 'cancelled') OR done_ips >= total_ips,
        0, seconds_per_ip * (total_ips - done_ips)
    ) AS remaining_seconds
FROM $stream_session_progress
JOIN (SELECT session_id, start_time FROM $scan_session_state) USING (session_id)
JOIN threads USING (session_id)
