-- Each host's score at the end of every day on which it was scanned.
WITH ports AS (
    SELECT ip_address, identity_key, ts AS ports_ts, ts::DATE AS day,
        count(DISTINCT (port, protocol))::INT AS p
    FROM ip_open_ports GROUP BY ip_address, identity_key, ts
    QUALIFY ts = max(ts) OVER (PARTITION BY ip_address, identity_key, ts::DATE)
), findings AS (
    SELECT ip_address, identity_key, ts AS vulnerabilities_ts, ts::DATE AS day, count(*)::INT AS f
    FROM vulnerability_scans GROUP BY ip_address, identity_key, ts
    QUALIFY ts = max(ts) OVER (PARTITION BY ip_address, identity_key, ts::DATE)
), days AS (
    SELECT ip_address, identity_key, day FROM ports
    UNION
    SELECT ip_address, identity_key, day FROM findings
)
SELECT ip_address, identity_key, days.day, ports_ts, vulnerabilities_ts,
    coalesce(p, 0) AS open_ports_count, coalesce(f, 0) AS vulnerabilities_count,
    greatest(100 - 5 * open_ports_count - 15 * vulnerabilities_count, 0) AS security_score
FROM days
ASOF LEFT JOIN ports USING (ip_address, identity_key, day)
ASOF LEFT JOIN findings USING (ip_address, identity_key, day)
