-- The winning metadata entry of each identity and minute.
WITH chosen AS (
    SELECT *, json_extract(entry, 'info') AS info FROM $metadata_entries
    QUALIFY 1 = row_number() OVER (
        PARTITION BY file_id, identity_key ORDER BY completeness DESC, entry_no
    )
)
SELECT identity_key AS identity_pubkey, entry ->> 'infoPubkey' AS info_pubkey,
    if(json_exists(info, 'name'), info ->> 'name', '') AS name,
    if(json_exists(info, 'details'), info ->> 'details', '') AS details,
    if(json_exists(info, 'website'), info ->> 'website', '') AS website,
    if(json_exists(info, 'iconUrl'), info ->> 'iconUrl', '') AS icon_url,
    if(json_exists(info, 'keybaseUsername'), info ->> 'keybaseUsername', '') AS keybase_username,
    ts, file_id
FROM chosen
QUALIFY 1 = row_number() OVER (PARTITION BY identity_key, ts ORDER BY fetched_at DESC, file_id DESC)
