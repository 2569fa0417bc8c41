-- The targets' stake per address block, ranked and accumulated.
WITH subnets AS (
    SELECT if(
            regexp_full_match(ip_address, '([0-9]+\.){3}[0-9]+'),
            array_to_string(string_split(ip_address, '.')[:3], '.') || '.0/24',
            ip_address
        ) AS subnet,
        count(DISTINCT identity_key) AS validators, count(DISTINCT ip_address) AS addresses,
        sum(activated_stake)::DECIMAL(38, 0) AS stake
    FROM $scan_targets GROUP BY ALL
)
SELECT *, row_number() OVER falling AS stake_rank,
    (sum(stake) OVER falling)::DOUBLE / (sum(stake) OVER ())::DOUBLE AS cumulative_share
FROM subnets
WINDOW falling AS (ORDER BY stake DESC, subnet)
