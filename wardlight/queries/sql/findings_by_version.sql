-- Findings by the version of the newest state row at or before them.
SELECT coalesce(version, 'unknown') AS version, severity, count(*) AS findings,
    count(DISTINCT identity_key) AS validators
FROM vulnerability_scans ASOF LEFT JOIN validators_state USING (identity_key, ts)
GROUP BY ALL
