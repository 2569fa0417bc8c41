-- Days whose closing score is below that of the host's preceding scored day.
WITH closing AS (
    SELECT *, ts::DATE AS day FROM security_scores
    QUALIFY 1 = row_number() OVER (
        PARTITION BY ip_address, identity_key, ts::DATE
        ORDER BY ts DESC, security_score, open_ports_count, vulnerabilities_count
    )
)
SELECT ip_address, identity_key, day, lag(day) OVER host AS previous_day,
    security_score, lag(security_score) OVER host AS previous_score,
    open_ports_count - lag(open_ports_count) OVER host AS ports_change,
    vulnerabilities_count - lag(vulnerabilities_count) OVER host AS vulnerabilities_change
FROM closing
WINDOW host AS (PARTITION BY ip_address, identity_key ORDER BY day)
QUALIFY security_score < previous_score
