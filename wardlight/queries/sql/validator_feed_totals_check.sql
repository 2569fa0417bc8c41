-- The stated totals of each validator file beside the sums of its entries.
WITH sums AS (
    SELECT file_id, count(*) AS n, sum(activated_stake) AS stake,
        sum(activated_stake) FILTER (is_delinquent) AS down, avg(skip_rate) AS rate
    FROM $validator_entries GROUP BY ALL
)
SELECT file_id, coalesce(n, 0) AS entries,
    coalesce(stake, 0)::DECIMAL(38, 0) AS entry_stake,
    try_cast(regexp_extract(root ->> 'totalActiveStake', '^-?\d+(\.0*)?\z') AS DECIMAL(38, 0))
        AS stated_stake,
    coalesce(down, 0)::DECIMAL(38, 0) AS entry_delinquent_stake,
    try_cast(regexp_extract(root ->> 'totalDelinquentStake', '^-?\d+(\.0*)?\z') AS DECIMAL(38, 0))
        AS stated_delinquent_stake,
    rate AS entry_skip_rate,
    try_cast(regexp_extract(root ->> 'averageSkipRate', '^[-+.\deE]+\z') AS DOUBLE)
        AS stated_skip_rate,
    (entry_stake = stated_stake AND entry_delinquent_stake = stated_delinquent_stake) IS TRUE
        AS stake_agrees
FROM $feed_documents LEFT JOIN sums USING (file_id)
WHERE feed = 'validators' AND json_type(root, '$.validators') = 'ARRAY'
