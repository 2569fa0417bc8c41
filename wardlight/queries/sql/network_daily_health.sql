-- Daily totals over each validator's last row of the day.
WITH closing AS (
    SELECT ts::DATE AS day, is_delinquent IS TRUE AS down,
        coalesce(activated_stake, 0)::DECIMAL(38, 0) AS stake,
        if(isnan(skip_rate), NULL, skip_rate) AS rate
    FROM validators_state
    QUALIFY ts = max(ts) OVER (PARTITION BY identity_key, ts::DATE)
)
SELECT day, count(*) AS validators, count(*) FILTER (down) AS delinquent_validators,
    sum(stake) AS total_stake, sum(if(down, stake, 0)) AS delinquent_stake,
    avg(rate) AS average_skip_rate,
    sum(rate * stake::DOUBLE) / nullif(sum(stake) FILTER (rate IS NOT NULL), 0)::DOUBLE
        AS weighted_skip_rate
FROM closing
GROUP BY day
