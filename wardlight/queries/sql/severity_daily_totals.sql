-- Findings by day and severity, by each alone, and overall.
SELECT CASE
        WHEN day IS NULL AND severity IS NULL THEN 'all'
        WHEN day IS NULL THEN 'severity'
        WHEN severity IS NULL THEN 'day'
        ELSE 'day_severity'
    END AS level,
    day, severity, count(*) AS findings, count(DISTINCT (ip_address, identity_key)) AS hosts,
    count(DISTINCT vulnerability_id) AS vulnerabilities,
    count(*) FILTER (verified) AS verified_findings
FROM (SELECT *, ts::DATE AS day FROM vulnerability_scans)
GROUP BY GROUPING SETS ((day, severity), (day), (severity), ())
HAVING count(*) > 0
