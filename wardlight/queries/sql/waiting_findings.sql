-- One row per element of each distinct spot-check result.
SELECT * EXCLUDE (finding), finding.*
FROM (
    SELECT * EXCLUDE (vulnerabilities), unnest(vulnerabilities) AS finding,
        generate_subscripts(vulnerabilities, 1)::INT AS finding_no
    FROM (SELECT DISTINCT * FROM scan_results)
)
