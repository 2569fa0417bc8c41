-- All rows of each host's newest vulnerability scan.
SELECT id, ip_address, identity_key, vulnerability_id, severity, cvss_score, ts
FROM vulnerability_scans
QUALIFY ts = max(ts) OVER (PARTITION BY ip_address, identity_key)
