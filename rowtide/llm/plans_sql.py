"""DuckDB reference queries for the exact corpus pipelines, run against views named after the input tables."""

EXACT_DEDUP = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = min(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM normalised WINDOW copies AS (PARTITION BY text)
"""

SUBSTRING_DEDUP = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
        AS passage
    FROM words
),
repeats AS (
    SELECT doc_id, place, word, place + 49 <= n AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS starts_repeat
    FROM windows
),
judged AS (
    SELECT *, bool_or(starts_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

_ASCII_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
WITH items AS (
    SELECT item_id::VARCHAR AS item_id, {_ASCII_WORDS} AS words, least(len(words), 13) AS width FROM benchmark
),
windows AS (
    SELECT item_id, width, array_to_string(words[place : place + width - 1], ' ') AS passage
    FROM items, unnest(range(1, len(words) - width + 2)) AS places(place) WHERE width > 0
),
split AS (SELECT doc_id, {_ASCII_WORDS} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
ahead AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
        AS next_words
    FROM words
),
passages AS (
    SELECT doc_id, place, array_to_string(next_words[:width], ' ') AS passage
    FROM ahead JOIN (SELECT DISTINCT width FROM windows) ON width <= len(next_words)
),
hits AS (SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit FROM passages JOIN windows USING (passage)),
found AS (SELECT doc_id, count(DISTINCT hit) AS n, list_sort(list(DISTINCT item_id)) AS ids FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN found USING (doc_id)
"""
