WITH texts AS (
    SELECT 'item' AS kind, item_id AS id, text FROM benchmark
    UNION ALL SELECT 'document', doc_id, text FROM documents
), words AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id AS item_id, least(len(words), 13) AS size,
           unnest([array_to_string(words[i : i + 12], ' ')
                   FOR i IN range(1, greatest(len(words) - 12, 1) + 1)]) AS phrase
    FROM words WHERE kind = 'item' AND len(words) > 0
), tokens AS (
    SELECT id AS doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM words WHERE kind = 'document'
), runs AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM tokens
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS place
    FROM (SELECT doc_id, place, size, array_to_string(run[:size], ' ') AS phrase
          FROM runs, (SELECT DISTINCT size FROM windows))
    JOIN windows USING (size, phrase)
), found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list_distinct(list(CAST(item_id AS VARCHAR)))), ',') AS items
    FROM hits GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM words LEFT JOIN found ON doc_id = id
WHERE kind = 'document'
