"""Brute-force DuckDB reference SQL for the near-duplicate and benchmark overlap queries."""

import string

_LOWERCASE_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"

NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE
split AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS w FROM documents),
sets AS (
    SELECT doc_id, list_distinct(
        [array_to_string(w[i + 1 : i + 5], ' ') FOR i IN range(greatest(len(w) - 4, sign(len(w))))]
    ) AS shingles
    FROM split
),
held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS src, b.doc_id AS dst
    FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION
    SELECT doc_id, dst FROM reached JOIN links ON other = src
)
SELECT doc_id, len(shingles) AS n_shingles, min(other) AS component_id
FROM sets JOIN reached USING (doc_id)
GROUP BY ALL
"""

_ALPHANUMERIC_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP_SQL = f"""
WITH
split AS (SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL} AS w FROM documents),
windows AS (
    SELECT item_id::VARCHAR AS item, least(len(w), 13) AS size, unnest(
        [array_to_string(w[i + 1 : i + 13], ' ') FOR i IN range(greatest(len(w) - 12, 1))]
    ) AS phrase
    FROM (SELECT item_id, {_ALPHANUMERIC_WORDS_SQL} AS w FROM benchmark)
    WHERE len(w) > 0
),
stretches AS (
    SELECT doc_id, unnest(range(len(w) - size + 1)) AS start, unnest(
        [array_to_string(w[i + 1 : i + size], ' ') FOR i IN range(len(w) - size + 1)]
    ) AS phrase
    FROM split, (SELECT DISTINCT size FROM windows)
),
hits AS (
    SELECT doc_id, item, unnest(range(start, start + size)) AS place
    FROM stretches JOIN windows USING (phrase)
)
SELECT doc_id, n_words,
       count(DISTINCT place) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(w) AS n_words FROM split) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
