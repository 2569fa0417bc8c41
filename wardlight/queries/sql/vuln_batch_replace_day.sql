-- The findings table once the sound batches have replaced their hosts' days.
WITH sound AS (
    SELECT batch_id, max(saved_at) AS ts FROM scan_results
    WHERE batch_id NOT IN (SELECT batch_id FROM $finding_constraint_check)
    GROUP BY ALL
), added AS (
    SELECT ip_address, identity_key, vulnerability_id, severity,
        try_cast(cvss_score::VARCHAR AS DECIMAL(3, 1)) AS cvss_score, title,
        coalesce(description, '') AS description, coalesce(solution, '') AS solution,
        coalesce(reference_urls, []) AS reference_urls, affected_service, affected_port,
        coalesce(script_output, '') AS script_output,
        coalesce(confidence_level, 'medium') AS confidence_level,
        coalesce(verified, false) AS verified, scan_session_id, scan_type, ts
    FROM $waiting_findings JOIN sound USING (batch_id)
    QUALIFY 1 = rank() OVER (
        PARTITION BY ip_address, identity_key, ts::DATE ORDER BY ts DESC, batch_id DESC
    )
)
SELECT * EXCLUDE (id) FROM vulnerability_scans AS stored
WHERE NOT EXISTS (
    SELECT 1 FROM added
    WHERE added.ip_address = stored.ip_address AND added.identity_key = stored.identity_key
        AND added.ts::DATE = stored.ts::DATE
)
UNION ALL
SELECT * FROM added
