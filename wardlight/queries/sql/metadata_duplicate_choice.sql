-- The chosen entry where a file has several for one identity.
SELECT file_id, identity_key AS identity_pubkey, count(*)::INT AS entries,
    min(entry_no) FILTER (completeness = best) AS chosen_entry_no,
    best AS best_completeness, min(completeness) AS worst_completeness,
    count(*) FILTER (completeness = best) > 1 AS tied
FROM (
    SELECT *, max(completeness) OVER (PARTITION BY file_id, identity_key) AS best
    FROM $metadata_entries
)
GROUP BY ALL
HAVING count(*) > 1
