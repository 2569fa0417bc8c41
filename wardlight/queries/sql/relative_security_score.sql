-- Each target's penalty as a share of the worst one.
WITH lost AS (
    SELECT ip_address, identity_key, open_ports_penalty + vulnerabilities_penalty AS penalty
    FROM $security_score_run
)
SELECT *, 100 * (1 - coalesce(penalty / nullif(max(penalty) OVER (), 0), 0)) AS relative_score
FROM lost
