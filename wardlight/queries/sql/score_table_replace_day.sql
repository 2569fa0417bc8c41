-- The score history once each new score has replaced its host's day.
WITH fresh AS $security_score_run
SELECT * FROM security_scores AS stored
WHERE NOT EXISTS (
    SELECT 1 FROM fresh
    WHERE fresh.ip_address = stored.ip_address AND fresh.identity_key = stored.identity_key
        AND fresh.ts::DATE = stored.ts::DATE
)
UNION ALL
SELECT * FROM fresh
