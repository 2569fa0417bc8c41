-- The distinct accepted feed files, parsed.
SELECT DISTINCT file_id, feed, fetched_at, try_cast(body AS JSON) AS root
FROM feed_files
WHERE json_valid(body) AND strlen(body) > 10
