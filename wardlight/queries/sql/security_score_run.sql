-- The score of every target, from its newest scans.
WITH ports AS (
    SELECT ip_address, identity_key, max(ts) AS ts, count(DISTINCT (port, protocol)) AS n
    FROM $latest_open_ports GROUP BY ALL
), findings AS (
    SELECT ip_address, identity_key, count(*) AS n FROM $latest_vulnerabilities GROUP BY ALL
), counted AS (
    SELECT ip_address, identity_key, ts,
        coalesce(ports.n, 0)::INT AS p, coalesce(findings.n, 0)::INT AS f
    FROM $scan_targets
    LEFT JOIN ports USING (ip_address, identity_key)
    LEFT JOIN findings USING (ip_address, identity_key)
)
SELECT ip_address, identity_key, greatest(100 - 5 * p - 15 * f, 0) AS security_score,
    p AS open_ports_count, f AS vulnerabilities_count,
    5 * p AS open_ports_penalty, 15 * f AS vulnerabilities_penalty, 100 AS base_score,
    coalesce(ts, TIMESTAMPTZ '2025-03-24 00:00:00+00') AS ts
FROM counted
