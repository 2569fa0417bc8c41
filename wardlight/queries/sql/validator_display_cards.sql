-- The display text of each validator.
SELECT identity_pubkey, left(identity_pubkey, 8) AS short_key,
    coalesce(nullif(name, ''), 'Unnamed Validator') AS display_name,
    concat_ws(
        chr(10), display_name,
        'Identity: ' || identity_pubkey,
        'Info Key: ' || coalesce(info_pubkey, 'None'),
        'Details: ' || nullif(details, ''),
        'Website: ' || nullif(website, ''),
        'Keybase: ' || nullif(keybase_username, ''),
        'Icon URL: ' || nullif(icon_url, '')
    ) AS card,
    ts AS last_updated
FROM $current_info
