-- Count, mean and extremes of a scoring run.
SELECT count(*) AS total_processed, coalesce(avg(security_score), 0) AS average_score,
    coalesce(min(security_score), 0) AS lowest_score,
    coalesce(max(security_score), 0) AS highest_score
FROM $security_score_run
