-- The winning validator entry of each identity and minute.
SELECT * EXCLUDE (fetched_at, entry_no, said) FROM $validator_entries
WHERE identity_key <> ''
QUALIFY 1 = row_number() OVER (
    PARTITION BY identity_key, ts ORDER BY fetched_at DESC, file_id DESC, entry_no DESC
)
