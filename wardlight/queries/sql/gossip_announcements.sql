-- Each node's last usable gossip entry.
SELECT identity_key, ip_address, entry ->> 'version' AS version, fetched_at, file_id
FROM $feed_entries
WHERE feed = 'gossip' AND reason IS NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY identity_key ORDER BY fetched_at DESC, file_id DESC, entry_no DESC
)
