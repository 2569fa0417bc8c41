-- Absent, unreadable, zero and other values per day and numeric column.
WITH fields AS (
    SELECT fetched_at::DATE AS day,
        unnest([
            'commission', 'skip_rate', 'activated_stake', 'credits',
            'last_vote', 'root_slot', 'epoch_credits'
        ]) AS column_name,
        unnest([
            said.commission, said.skip_rate, said.activated_stake, said.credits,
            said.last_vote, said.root_slot, said.epoch_credits
        ]) AS text,
        unnest([
            commission, skip_rate, activated_stake, credits, last_vote, root_slot, epoch_credits
        ]) AS number
    FROM $validator_entries
)
SELECT day, column_name, count(*) - count(text) AS absent,
    count(text) - count(number) AS unreadable,
    count(*) FILTER (number = 0) AS zeros, count(*) FILTER (number <> 0) AS nonzeros
FROM fields
GROUP BY ALL
