-- New state rows with null for zero and false, except in commission and credits.
SELECT * REPLACE (
    nullif(is_delinquent, false) AS is_delinquent, nullif(skip_rate, 0) AS skip_rate,
    nullif(activated_stake, 0) AS activated_stake, nullif(last_vote, 0) AS last_vote,
    nullif(root_slot, 0) AS root_slot, nullif(epoch_credits, 0) AS epoch_credits
)
FROM $new_state_rows
