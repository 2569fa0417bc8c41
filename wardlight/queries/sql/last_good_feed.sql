-- The last accepted file of each collector and feed, and the files after it.
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY collector_id, feed ORDER BY fetched_at DESC, file_id DESC
    ) AS age
    FROM (SELECT DISTINCT file_id, collector_id, fetched_at FROM feed_files)
    JOIN $feed_acceptance_gate USING (file_id)
)
SELECT collector_id, feed,
    arg_min(file_id, age) FILTER (verdict = 'accepted') AS good_file_id,
    arg_min(fetched_at, age) FILTER (verdict = 'accepted') AS good_fetched_at,
    coalesce(min(age) FILTER (verdict = 'accepted') - 1, count(*)) AS rejected_since,
    max(fetched_at) AS last_fetched_at
FROM numbered
GROUP BY ALL
