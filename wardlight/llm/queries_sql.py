"""DuckDB SQL reference implementations for the exactly specified columns of the corpus queries.

The statements reference the tables by name and check every text position by brute force. They
share no code with the Spark operators, so tests can use them as an independent oracle.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

_TERMS_SQL = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# DuckDB's built-in case folding would also match non-ASCII letters, such as the Kelvin sign.
_SECRET_KEYWORD_PATTERN = "".join(
    f"[{char}{char.upper()}]" if char.isalpha() else char
    for char in "password|passwd|secret|token|api_?key"
)
_NUMBERED_DOCS_CTE = """docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS text FROM documents)"""


def _build_ngram_ctes(words_sql: str, n: int) -> str:
    """Build CTEs that tokenize documents with ``words_sql`` and emit an n-gram at each position."""
    return f"""WITH {_NUMBERED_DOCS_CTE},
worded AS MATERIALIZED (SELECT *, {words_sql} AS words FROM docs),
places AS (
    SELECT doc, place, list(word) OVER (
        PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND {n - 1} FOLLOWING) AS ahead
    FROM (SELECT doc, unnest(range(len(words))) AS place, unnest(words) AS word FROM worded))"""


BENCHMARK_OVERLAP_SQL = f"""{_build_ngram_ctes(_TERMS_SQL, 13)},
windows AS (
    SELECT item_id::VARCHAR AS item, words[place + 1 : place + 13] AS phrase
    FROM (SELECT item_id, words, unnest(range(greatest(len(words) - 12, 1))) AS place
          FROM (SELECT item_id, {_TERMS_SQL} AS words FROM benchmark))
    WHERE len(words) > 0),
hit_words AS (
    SELECT doc, item, unnest(range(place, place + len(phrase))) AS place
    FROM places JOIN windows ON ahead[1] = phrase[1] AND ahead[len(phrase)] = phrase[-1]
    WHERE ahead[: len(phrase)] = phrase AND len(phrase) < 13
    UNION ALL
    SELECT doc, item, unnest(range(place, place + 13)) FROM places JOIN windows ON ahead = phrase),
hits AS (
    SELECT doc, count(DISTINCT place) AS hit, count(DISTINCT item) AS items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words GROUP BY doc)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN hits USING (doc)
"""

KNOWN_SECRETS_SQL = f"""WITH {_NUMBERED_DOCS_CTE},
shapes (turn, kind, pattern, least_length) AS (VALUES
    (1, 'assign', '(?:{_SECRET_KEYWORD_PATTERN})["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 12),
    (2, 'access', '(AKIA[A-Z0-9]+)', 18),
    (3, 'hex', '([0-9a-f]{{16,}})', 16)),
matches AS (
    SELECT doc, turn, kind, least_length,
           unnest(regexp_split_to_array(text, pattern)) AS skipped,
           generate_subscripts(regexp_split_to_array(text, pattern), 1) AS number,
           unnest(regexp_extract_all(text, pattern)) AS matched,
           unnest(regexp_extract_all(text, pattern, 1)) AS found
    FROM docs JOIN shapes ON regexp_matches(text, pattern)),
spans AS (
    SELECT *, sum(length(skipped || matched)) OVER (PARTITION BY doc, kind ORDER BY number) AS stop
    FROM matches QUALIFY length(found) >= least_length)
SELECT doc_id, count(*) FILTER (kind = 'assign') AS n_assign,
       count(*) FILTER (kind = 'access') AS n_access, count(*) FILTER (kind = 'hex') AS n_hex,
       sha256(coalesce(string_agg(kind || ':' || (stop - length(matched)) || ':' || stop, ','
                                  ORDER BY stop - length(matched), turn), '')) AS base_sha256
FROM docs LEFT JOIN spans USING (doc) GROUP BY doc, doc_id
"""

LICENSE_MENTIONS_SQL = f"""{_build_ngram_ctes(_TERMS_SQL, 3)},
mentions AS (
    SELECT doc, place,
           CASE WHEN ahead[:2] = ['mit', 'license'] THEN 'mit'
                WHEN ahead[:2] = ['apache', 'license'] THEN 'apache'
                WHEN ahead = ['general', 'public', 'license'] THEN 'gpl' END AS licence
    FROM places WHERE licence IS NOT NULL)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT licence, ',' ORDER BY licence), '') AS base_labels
FROM worded LEFT JOIN mentions USING (doc) GROUP BY doc, doc_id, n_words
"""

QUALITY_COUNTS_SQL = f"""{_build_ngram_ctes(f"regexp_extract_all(text, '{_WORD_PATTERN}')", 3)},
repeats AS (
    SELECT doc, place FROM places WHERE len(ahead) = 3
    QUALIFY count(*) OVER (PARTITION BY doc, ahead) > 1),
covered AS (
    SELECT doc, count(DISTINCT place) AS repeated
    FROM (SELECT doc, unnest(range(place, place + 3)) AS place FROM repeats) GROUP BY doc),
lines AS (
    SELECT doc, count(*) - count(DISTINCT line) AS copies
    FROM (SELECT doc, unnest(string_split(text, chr(10))) AS line FROM docs)
    WHERE regexp_matches(line, '{_WORD_PATTERN}') GROUP BY doc)
SELECT doc_id, len(words) AS n_words,
       length(text) - length(regexp_replace(text, '{_WORD_PATTERN}', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       coalesce(copies, 0) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM worded LEFT JOIN covered USING (doc) LEFT JOIN lines USING (doc)
"""
