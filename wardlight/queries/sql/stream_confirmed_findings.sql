-- Findings whose port a scan of the preceding 24 hours saw open.
SELECT DISTINCT id, scan.ts AS port_ts, ip_address, identity_key, vulnerability_id,
    affected_port, finding.ts AS finding_ts
FROM vulnerability_scans AS finding
JOIN ip_open_ports AS scan USING (ip_address, identity_key)
WHERE port = affected_port AND scan.ts BETWEEN finding.ts - INTERVAL 24 HOUR AND finding.ts
