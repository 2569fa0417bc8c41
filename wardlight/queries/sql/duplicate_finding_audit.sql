-- Findings that repeat another one or copy it to the host level.
WITH compared AS (
    SELECT *,
        min(id) FILTER (affected_port IS NOT NULL) OVER (
            PARTITION BY ip_address, identity_key, ts, vulnerability_id, script_output
        ) AS port_id,
        min(id) OVER (
            PARTITION BY ip_address, identity_key, ts, vulnerability_id, script_output,
                affected_port, affected_service
        ) AS first_id,
        (affected_service = 'host' AND affected_port IS NULL AND port_id IS NOT NULL) IS TRUE
            AS is_copy
    FROM vulnerability_scans
)
SELECT id, ip_address, identity_key, ts, if(is_copy, 'host_copy', 'repeat') AS reason,
    if(is_copy, port_id, first_id) AS original_id
FROM compared
WHERE is_copy OR first_id < id
