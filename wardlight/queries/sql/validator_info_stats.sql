-- Size and coverage of the metadata history.
SELECT count(*) AS total_records, count(DISTINCT identity_pubkey) AS unique_validators,
    max(ts) AS latest_ts,
    count(DISTINCT identity_pubkey) FILTER (length(name) > 0) AS validators_with_names,
    count(DISTINCT identity_pubkey) FILTER (length(website) > 0) AS validators_with_websites
FROM validator_info
