-- The Kaplan-Meier curve of each severity, over the ages of its cases in whole days.
WITH severities AS (
    SELECT ip_address, identity_key, vulnerability_id,
        coalesce(arg_min(severity, list_position(['high', 'medium', 'low'], severity)), 'info')
            AS severity
    FROM vulnerability_scans GROUP BY ip_address, identity_key, vulnerability_id
), ages AS (
    SELECT severity, floor(days_open)::INT AS age_days, count(fixed_at) AS fixed_cases,
        count(*) - count(fixed_at) AS censored_cases
    FROM $vulnerability_lifetimes
    JOIN severities USING (ip_address, identity_key, vulnerability_id)
    GROUP BY ALL
), risks AS (
    SELECT severity, age_days,
        sum(fixed_cases + censored_cases)
            OVER (PARTITION BY severity ORDER BY age_days DESC)::BIGINT AS at_risk,
        fixed_cases, censored_cases
    FROM ages
)
SELECT *,
    product(1 - fixed_cases / at_risk) OVER (PARTITION BY severity ORDER BY age_days) AS open_share
FROM risks
