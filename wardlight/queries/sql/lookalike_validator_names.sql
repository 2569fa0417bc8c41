-- Pairs of current names at most one edit apart, by comparing all names of similar length.
WITH named AS (
    SELECT identity_pubkey, name,
        regexp_replace(lower(name), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+\z', '', 'g') AS folded
    FROM $current_info
    WHERE length(folded) >= 5
), shortened AS (
    SELECT *, [folded[:i - 1] || folded[i + 1:] FOR i IN range(1, length(folded) + 1)] AS cuts
    FROM named
)
SELECT a.identity_pubkey AS identity_a, b.identity_pubkey AS identity_b,
    a.name AS name_a, b.name AS name_b, (a.folded <> b.folded)::INT AS distance
FROM shortened AS a
JOIN shortened AS b
    ON a.identity_pubkey < b.identity_pubkey AND abs(len(a.cuts) - len(b.cuts)) <= 1
WHERE list_contains(a.cuts, b.folded) OR list_contains(b.cuts, a.folded)
    OR list_contains([pair[1] = pair[2] FOR pair IN list_zip(a.cuts, b.cuts)], true)
