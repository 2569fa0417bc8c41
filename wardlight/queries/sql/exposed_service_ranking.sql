-- The ports that targets leave open, ranked by how many do.
WITH targets AS $scan_targets, exposed AS (
    SELECT ip_address, identity_key, port, protocol, coalesce(service, 'unknown') AS service
    FROM targets JOIN $latest_open_ports USING (ip_address, identity_key)
), usual AS (
    SELECT port, protocol, first(service ORDER BY n DESC, service) AS usual_service
    FROM (
        SELECT port, protocol, service, count(DISTINCT identity_key) AS n FROM exposed GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT port, protocol, count(DISTINCT identity_key) AS validators,
    count(DISTINCT ip_address) AS addresses,
    count(DISTINCT identity_key) / (SELECT count(*) FROM targets) AS target_share, usual_service,
    (rank() OVER (ORDER BY count(DISTINCT identity_key) DESC))::INT AS exposure_rank
FROM exposed JOIN usual USING (port, protocol)
GROUP BY port, protocol, usual_service
