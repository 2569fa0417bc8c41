-- The rules of the findings table that waiting findings break.
SELECT result_id, finding_no, rule[1] AS column_name, batch_id, rule[2] AS violation
FROM (
    SELECT result_id, finding_no, batch_id, unnest([
        if(vulnerability_id IS NULL, ['vulnerability_id', 'required'], NULL),
        if(severity IS NULL, ['severity', 'required'], NULL),
        if(title IS NULL, ['title', 'required'], NULL),
        if(length(vulnerability_id) > 100, ['vulnerability_id', 'too_long'], NULL),
        if(length(severity) > 20, ['severity', 'too_long'], NULL),
        if(length(title) > 500, ['title', 'too_long'], NULL),
        if(length(affected_service) > 100, ['affected_service', 'too_long'], NULL),
        if(length(confidence_level) > 20, ['confidence_level', 'too_long'], NULL),
        if(length(ip_address) > 50, ['ip_address', 'too_long'], NULL),
        if(length(identity_key) > 44, ['identity_key', 'too_long'], NULL),
        if(length(scan_type) > 50, ['scan_type', 'too_long'], NULL),
        if(isnan(cvss_score) OR abs(cvss_score) >= 99.95, ['cvss_score', 'out_of_range'], NULL)
    ]) AS rule
    FROM $waiting_findings
)
WHERE rule IS NOT NULL
