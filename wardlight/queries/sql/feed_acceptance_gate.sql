-- The verdict on each distinct feed file.
SELECT DISTINCT file_id, feed, strlen(body) AS size_bytes,
    CASE
        WHEN body IS NULL THEN 'missing'
        WHEN NOT json_valid(body) THEN 'invalid_json'
        WHEN strlen(body) <= 10 THEN 'too_small'
        ELSE 'accepted'
    END AS verdict
FROM feed_files
