-- Current validators and stake per version.
WITH filled AS (
    SELECT coalesce(version, 'unknown') AS version, is_delinquent IS TRUE AS down,
        coalesce(activated_stake, 0)::DECIMAL(38, 0) AS stake
    FROM $current_state
)
SELECT version, count(*) FILTER (NOT down) AS current_validators,
    count(*) FILTER (down) AS delinquent_validators,
    sum(if(down, 0, stake)) AS current_stake, sum(if(down, stake, 0)) AS delinquent_stake,
    sum(stake)::DOUBLE / nullif(sum(sum(stake)) OVER (), 0)::DOUBLE AS stake_share
FROM filled
GROUP BY version
