-- The usable metadata entries with the number of their info strings that have content.
SELECT *, coalesce(len([
        value FOR value IN json_extract(entry, '$.info.*')
        IF json_type(value) = 'VARCHAR' AND regexp_matches(value ->> '$', '[^\pZ\t-\r\x85]')
    ]), 0)::INT AS completeness
FROM $feed_entries
WHERE feed = 'metadata' AND reason IS NULL
