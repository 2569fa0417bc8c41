-- Each validator's figures over its whole history, ranked by the credits that it earned.
WITH paired AS (
    SELECT *, epoch_us(lead(ts) OVER in_turn) - epoch_us(ts) AS lasts,
        lag(commission IGNORE NULLS) OVER in_turn AS commission_before
    FROM validators_state
    WINDOW in_turn AS (PARTITION BY identity_key ORDER BY ts)
), listed AS (
    SELECT identity_key, count(*) AS samples,
        sum(if(is_delinquent, 0, lasts))::DOUBLE / sum(lasts) AS uptime,
        avg(skip_rate) FILTER (NOT isnan(skip_rate)) AS average_skip_rate,
        list(credits::DECIMAL(38, 0) ORDER BY ts) FILTER (credits IS NOT NULL) AS earned,
        list(activated_stake::DECIMAL(38, 0) ORDER BY ts)
            FILTER (activated_stake IS NOT NULL) AS stakes,
        last(commission ORDER BY ts) FILTER (commission IS NOT NULL) AS last_commission,
        count(*) FILTER (commission > commission_before) AS commission_raises
    FROM paired GROUP BY identity_key
), cards AS (
    SELECT identity_key, samples, uptime, average_skip_rate,
        if(len(earned) > 1, earned[-1] - earned[1], NULL) AS credits_earned,
        if(len(stakes) > 1, stakes[-1] - stakes[1], NULL) AS stake_change,
        last_commission AS commission, commission_raises
    FROM listed
)
SELECT *,
    if(credits_earned IS NULL, NULL, rank() OVER (ORDER BY credits_earned DESC NULLS LAST))
        AS credits_rank
FROM cards
