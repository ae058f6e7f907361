"""DuckDB equivalents of the ``queries`` that can be fully expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_WORDS = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH document AS (SELECT doc_id, {_WORDS} AS words FROM documents),
item AS (SELECT item_id, {_WORDS} AS words FROM benchmark),
item_window AS (
    SELECT item_id, least(len(words), 13) AS size,
        unnest([array_to_string(words[i : i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))]) AS run
    FROM item WHERE len(words) > 0
),
document_run AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM document, (SELECT DISTINCT size FROM item_window)
),
hit AS (
    SELECT doc_id, count(DISTINCT place) AS places, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT *, unnest(range(start, start + size)) AS place FROM document_run JOIN item_window USING (size, run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM document LEFT JOIN hit USING (doc_id)
"""
