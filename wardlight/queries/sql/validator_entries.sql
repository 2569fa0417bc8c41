-- Every object of the validator files: the text that it gives for each number, and typed values.
WITH texts AS (
    SELECT *, {
        commission: entry ->> 'commission',
        skip_rate: coalesce(entry ->> 'skipRate', entry ->> 'skip_rate'),
        activated_stake: coalesce(entry ->> 'activatedStake', entry ->> 'activated_stake'),
        credits: entry ->> 'credits',
        last_vote: coalesce(entry ->> 'lastVote', entry ->> 'last_vote'),
        root_slot: coalesce(entry ->> 'rootSlot', entry ->> 'root_slot'),
        epoch_credits: coalesce(entry ->> 'epochCredits', entry ->> 'epoch_credits')
    } AS said, '^-?\d+(\.0*)?\z' AS whole
    FROM $feed_entries
    WHERE feed = 'validators' AND reason IS DISTINCT FROM 'not_object'
)
SELECT identity_key,
    coalesce(entry ->> 'voteAccountPubkey', entry ->> 'vote_account') AS vote_account,
    try_cast(regexp_extract(said.commission, whole) AS INT) AS commission,
    nullif(entry ->> 'version', 'unknown') AS version,
    try_cast(coalesce(entry ->> 'delinquent', entry ->> 'is_delinquent', 'false') AS BOOLEAN)
        AS is_delinquent,
    try_cast(regexp_extract(said.skip_rate, '^[-+.\deE]+\z') AS DOUBLE) AS skip_rate,
    try_cast(regexp_extract(said.activated_stake, whole) AS BIGINT) AS activated_stake,
    try_cast(regexp_extract(said.credits, whole) AS BIGINT) AS credits,
    try_cast(regexp_extract(said.last_vote, whole) AS BIGINT) AS last_vote,
    try_cast(regexp_extract(said.root_slot, whole) AS BIGINT) AS root_slot,
    try_cast(regexp_extract(said.epoch_credits, whole) AS BIGINT) AS epoch_credits,
    ts, file_id, fetched_at, entry_no, said
FROM texts
