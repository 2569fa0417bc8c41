-- The set differences between each scan and the host's preceding one.
WITH scans AS (
    SELECT *, lag(ts) OVER (PARTITION BY ip_address, identity_key ORDER BY ts) AS previous_ts
    FROM (SELECT DISTINCT ip_address, identity_key, ts FROM ip_open_ports)
), later AS (
    SELECT ip_address, identity_key, port, protocol, ts, previous_ts
    FROM scans JOIN ip_open_ports USING (ip_address, identity_key, ts)
), earlier AS (
    SELECT ip_address, identity_key, port, protocol, ts, previous_ts
    FROM scans
    JOIN (SELECT * RENAME (ts AS previous_ts) FROM ip_open_ports)
        USING (ip_address, identity_key, previous_ts)
)
SELECT *, if(previous_ts IS NULL, 'first_seen', 'opened') AS change
FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, 'closed' FROM (FROM earlier EXCEPT FROM later)
