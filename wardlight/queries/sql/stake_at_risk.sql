-- The stake of the targets that currently show each vulnerability.
WITH targets AS $scan_targets, affected AS (
    SELECT vulnerability_id, identity_key, ip_address, activated_stake,
        min(coalesce(list_position(['high', 'medium', 'low'], severity), 4)) AS worst
    FROM targets JOIN $latest_vulnerabilities USING (ip_address, identity_key)
    GROUP BY ALL
)
SELECT vulnerability_id, count(DISTINCT identity_key) AS validators,
    count(DISTINCT ip_address) AS addresses, sum(activated_stake)::DECIMAL(38, 0) AS stake,
    sum(activated_stake) / (SELECT sum(activated_stake) FROM targets) AS stake_share,
    ['high', 'medium', 'low', 'info'][min(worst)] AS worst_severity
FROM affected
GROUP BY vulnerability_id
