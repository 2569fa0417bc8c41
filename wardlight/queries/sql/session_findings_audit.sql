-- Reported against stored findings per session.
SELECT session_id, status, total_vulnerabilities AS reported_findings,
    coalesce(n, 0) AS stored_findings,
    CASE
        WHEN status IS NULL THEN 'no_session'
        WHEN stored_findings = reported_findings THEN 'match'
        WHEN stored_findings < reported_findings THEN 'fewer_stored'
        ELSE 'more_stored'
    END AS verdict
FROM $scan_session_state
FULL JOIN (
    SELECT scan_session_id AS session_id, count(*) AS n FROM vulnerability_scans GROUP BY ALL
) USING (session_id)
