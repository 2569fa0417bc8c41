-- The versions whose stated validators or stake differ from the file's entries.
WITH listed AS (
    SELECT file_id, coalesce(version, 'unknown') AS version, count(*) AS n,
        sum(activated_stake) AS stake
    FROM $validator_entries GROUP BY ALL
), stated AS (
    SELECT file_id, member.key AS version,
        coalesce(try_cast(member.value ->> 'currentValidators' AS BIGINT), 0)
            + coalesce(try_cast(member.value ->> 'delinquentValidators' AS BIGINT), 0) AS n,
        coalesce(try_cast(member.value ->> 'currentActiveStake' AS HUGEINT), 0)
            + coalesce(try_cast(member.value ->> 'delinquentActiveStake' AS HUGEINT), 0) AS stake
    FROM $feed_documents AS file, json_each(file.root, '$.stakeByVersion') AS member
    WHERE feed = 'validators' AND json_type(file.root, '$.validators') = 'ARRAY'
        AND json_type(file.root, '$.stakeByVersion') = 'OBJECT'
)
SELECT file_id, version,
    coalesce(listed.n, 0) AS entry_validators, coalesce(stated.n, 0) AS stated_validators,
    coalesce(listed.stake, 0)::DECIMAL(38, 0) AS entry_stake,
    coalesce(stated.stake, 0)::DECIMAL(38, 0) AS stated_stake
FROM listed FULL JOIN stated USING (file_id, version)
WHERE entry_validators <> stated_validators OR entry_stake <> stated_stake
