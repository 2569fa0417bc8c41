-- The distinct rows of each host's newest port scan.
SELECT DISTINCT * FROM ip_open_ports
QUALIFY ts = max(ts) OVER (PARTITION BY ip_address, identity_key)
