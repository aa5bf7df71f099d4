"""Brute-force reference implementations of selected corpus jobs in DuckDB SQL."""

import string


def _shingles_sql(table: str, key: str, words_expr: str) -> str:
    """Build a subquery that returns each row's distinct five-word shingles and their count as ``size``."""
    return f"""(
    SELECT *, count(*) OVER (PARTITION BY {key}) AS size
    FROM (SELECT DISTINCT {key},
                 unnest([array_to_string(words[n:n + 4], ' ') FOR n IN range(1, greatest(len(words) - 3, 2))])
                     AS shingle
          FROM (SELECT {key}, {words_expr} AS words FROM {table}) WHERE len(words) > 0))"""


_ASCII_LOWER = (
    f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)
_WORDS = rf"regexp_extract_all({_ASCII_LOWER}, '[^\x20\x09-\x0D]+')"
_BARE_WORDS = r"regexp_extract_all(lower(text), '[^\x20\x09-\x0D[:punct:]]+')"

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE sets AS {_shingles_sql("documents", "doc_id", _WORDS)},
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sets a JOIN sets b USING (shingle) WHERE a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id, doc_id = component_id AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sets) USING (doc_id) GROUP BY doc_id, size
"""

LEAKED_ITEMS = f"""
SELECT doc_id, item_id, count(*) AS n_shared, count(*) / i.size AS containment
FROM {_shingles_sql("documents", "doc_id", _BARE_WORDS)} d
JOIN {_shingles_sql("benchmark", "item_id", _BARE_WORDS)} i USING (shingle)
GROUP BY doc_id, item_id, i.size HAVING 100 * count(*) >= 80 * i.size
"""
