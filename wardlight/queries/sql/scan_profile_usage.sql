-- The profile and the use of each requested scan type.
SELECT scan_type, if(scan_type IN ('quick', 'comprehensive'), scan_type, 'default') AS profile,
    CASE scan_type
        WHEN 'quick' THEN '-Pn -F --script=vuln'
        WHEN 'comprehensive' THEN '-Pn -p- --script=vuln,safe,external'
        ELSE '-Pn --script=vuln'
    END AS scanner_args,
    count(*) AS reports, count(DISTINCT session_id) AS sessions,
    avg(scan_seconds) FILTER (NOT isnan(scan_seconds)) AS average_seconds
FROM (SELECT DISTINCT report_id, session_id, scan_type, scan_seconds FROM vuln_reports)
GROUP BY scan_type
