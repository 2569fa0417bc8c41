-- The waiting findings, unchanged, with their one-line labels.
SELECT result_id, finding_no,
    coalesce(vulnerability_id, 'None') || ' - ' || upper(severity) || ' - '
        || coalesce(affected_service, 'None') || coalesce(':' || nullif(affected_port, 0), '')
        AS label,
    vulnerability_id, title, description, severity, cvss_score, solution, reference_urls,
    script_output, confidence_level, affected_port, affected_service, protocol
FROM $waiting_findings
