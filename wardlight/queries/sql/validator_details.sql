-- Every validator's current state, address, metadata, open ports and findings.
WITH ports AS (
    SELECT ip_address, identity_key, list_sort(list(DISTINCT port)) AS listed
    FROM $latest_open_ports GROUP BY ALL
), findings AS (
    SELECT ip_address, identity_key, list_sort(list(DISTINCT vulnerability_id)) AS listed
    FROM $latest_vulnerabilities GROUP BY ALL
)
SELECT identity_key, vote_account, version, commission, activated_stake,
    coalesce(is_delinquent, false) AS is_delinquent, ip_address, name, website,
    coalesce(ports.listed, []) AS open_ports, coalesce(findings.listed, []) AS vulnerability_ids
FROM $current_state
LEFT JOIN $current_peers USING (identity_key)
LEFT JOIN ports USING (ip_address, identity_key)
LEFT JOIN findings USING (ip_address, identity_key)
LEFT JOIN $current_info ON identity_pubkey = identity_key
