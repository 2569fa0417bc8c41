-- The stay of each vulnerability on each host, from the numbers of the scans that show it.
WITH shown AS (
    SELECT DISTINCT ip_address, identity_key, vulnerability_id, ts,
        dense_rank() OVER (PARTITION BY ip_address, identity_key ORDER BY ts) AS scan_no
    FROM vulnerability_scans
), stepped AS (
    SELECT *, scan_no - lag(scan_no) OVER (
        PARTITION BY ip_address, identity_key, vulnerability_id ORDER BY ts
    ) AS step
    FROM shown
), stays AS (
    SELECT ip_address, identity_key, vulnerability_id, min(ts) AS first_seen,
        max(ts) AS last_seen, count(*) AS scans_seen, max(scan_no) + 1 AS scan_no,
        count(*) FILTER (step > 1) AS relapses
    FROM stepped GROUP BY ALL
)
SELECT ip_address, identity_key, vulnerability_id, first_seen, last_seen, scans_seen, fixed_at,
    (epoch_us(coalesce(fixed_at, last_seen)) - epoch_us(first_seen)) / 86400e6 AS days_open,
    relapses
FROM stays
LEFT JOIN (SELECT DISTINCT ip_address, identity_key, scan_no, ts AS fixed_at FROM shown)
    USING (ip_address, identity_key, scan_no)
