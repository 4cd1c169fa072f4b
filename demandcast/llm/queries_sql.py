"""DuckDB reference SQL for the corpus queries that can be expressed in SQL."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), words AS (
    SELECT kind, id, len(words) AS n_words, unnest(range(len(words))) AS place, unnest(words) AS word FROM split
), phrases AS (
    SELECT *, list(word) OVER (PARTITION BY kind, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS phrase
    FROM words
), windows AS (
    SELECT id::VARCHAR AS item_id, word, phrase FROM phrases WHERE kind = 'item' AND len(phrase) = least(n_words, 13)
), occurrences AS (
    SELECT id, item_id, place, len(phrase) AS width FROM phrases JOIN windows USING (phrase) WHERE kind = 'document'
    UNION ALL
    SELECT id, item_id, place, len(short.phrase)
    FROM phrases JOIN (FROM windows WHERE len(phrase) < 13) short USING (word)
    WHERE kind = 'document' AND phrases.phrase[1:len(short.phrase)] = short.phrase
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM (SELECT id, item_id, unnest(range(place, place + width)) AS place FROM occurrences)
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE kind = 'document'
"""
