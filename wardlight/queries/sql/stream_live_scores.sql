-- The score of every scanned host once all scans have arrived.
SELECT ip_address, identity_key,
    (count(DISTINCT (port, protocol)) FILTER (port IS NOT NULL))::INT AS open_ports_count,
    count(id)::INT AS vulnerabilities_count,
    greatest(100 - 5 * open_ports_count - 15 * vulnerabilities_count, 0) AS security_score,
    max(ts) AS updated_at
FROM (FROM $latest_open_ports UNION ALL BY NAME FROM $latest_vulnerabilities)
GROUP BY ip_address, identity_key
