-- uses: folded_documents
WITH texts AS (
    SELECT position, doc_id, regexp_extract_all(folded, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM folded_documents
), items AS (
    SELECT item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words, least(len(words), 13) AS size
    FROM benchmark WHERE len(words) > 0
), passages AS (
    SELECT item_id, size, words[first:first + size - 1] AS passage
    FROM items, unnest(range(1, len(words) - size + 2)) AS firsts(first)
), ahead AS (
    SELECT position, place, list(word) OVER (
        PARTITION BY position ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS words
    FROM (SELECT position, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), runs AS (
    SELECT position, place, words[1:size] AS passage
    FROM ahead, (SELECT DISTINCT size FROM items) WHERE len(words) >= size
), hits AS (
    SELECT position, count(DISTINCT word) AS n_hit,
           list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (SELECT position, item_id, unnest(range(place, place + size)) AS word
          FROM runs JOIN passages USING (passage))
    GROUP BY position
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (position)
