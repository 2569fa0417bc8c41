-- Every entry of the accepted files, with its identity and the reason why it is skipped, if any.
WITH listed AS (
    SELECT file_id, feed, fetched_at,
        CASE
            WHEN feed = 'gossip' AND json_type(root) = 'OBJECT' THEN [root]
            WHEN feed IN ('gossip', 'metadata') THEN json_extract(root, '$[*]')
            WHEN feed = 'validators' THEN json_extract(root, '$.validators[*]')
        END AS entries
    FROM $feed_documents
), entries AS (
    SELECT file_id, feed, fetched_at, date_trunc('minute', fetched_at) AS ts,
        generate_subscripts(entries, 1)::INT AS entry_no, unnest(entries) AS entry
    FROM listed
), keyed AS (
    SELECT *,
        if(
            feed = 'validators' AND (entry ->> 'identityPubkey') IS NULL,
            'identity_key', 'identityPubkey'
        ) AS key_field,
        if(json_type(entry, key_field) = 'VARCHAR', entry ->> key_field, '') AS identity_key,
        if(json_type(entry, 'ipAddress') = 'VARCHAR', entry ->> 'ipAddress', '') AS ip_address
    FROM entries
)
SELECT *,
    CASE
        WHEN json_type(entry) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN feed = 'gossip'
            AND NOT list_has_all(json_keys(entry), ['ipAddress', 'identityPubkey', 'version'])
            THEN 'missing_key'
        WHEN identity_key = '' THEN 'no_identity'
        WHEN feed = 'gossip' AND ip_address = '' THEN 'no_address'
        WHEN feed = 'gossip' AND (length(identity_key) > 44 OR length(ip_address) > 50)
            THEN 'too_long'
    END AS reason
FROM keyed
