-- Combinations of address, port, protocol and time that are stored more than once.
SELECT ip_address, port, protocol, ts, count(*) AS row_count,
    count(DISTINCT identity_key) AS identities
FROM ip_open_ports
GROUP BY ALL
HAVING count(*) > 1
