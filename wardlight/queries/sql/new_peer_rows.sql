-- The winning gossip entry of each identity and minute.
SELECT identity_key, ip_address,
    try_cast(regexp_extract(entry ->> 'gossipPort', '^-?\d+(\.0*)?\z') AS INT) AS gossip_port,
    try_cast(regexp_extract(entry ->> 'tpuPort', '^-?\d+(\.0*)?\z') AS INT) AS tpu_port,
    try_cast(regexp_extract(entry ->> 'tpuQuicPort', '^-?\d+(\.0*)?\z') AS INT) AS tpu_quic_port,
    ts, file_id
FROM $feed_entries
WHERE feed = 'gossip' AND reason IS NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY identity_key, ts ORDER BY fetched_at DESC, file_id DESC, entry_no DESC
)
