-- Active, new, returned and lost nodes per day.
WITH active AS (
    SELECT DISTINCT identity_key, ts::DATE AS day FROM gossip_peers
), marked AS (
    SELECT today.day, yesterday.day IS NOT NULL AS stayed,
        today.day = min(today.day) OVER (PARTITION BY today.identity_key) AS is_new
    FROM active AS today
    LEFT JOIN active AS yesterday
        ON yesterday.identity_key = today.identity_key AND yesterday.day = today.day - 1
)
SELECT day, count(*) AS active_peers, count(*) FILTER (is_new) AS new_peers,
    count(*) FILTER (NOT is_new AND NOT stayed) AS returned_peers,
    (SELECT count(*) FROM active WHERE active.day = marked.day - 1) - count(*) FILTER (stayed)
        AS lost_peers
FROM marked
GROUP BY day
