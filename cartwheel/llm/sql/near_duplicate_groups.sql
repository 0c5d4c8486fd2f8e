-- uses: folded_documents
WITH RECURSIVE sets AS (
    SELECT position, doc_id, regexp_extract_all(folded, '[^\x20\x09-\x0D]+') AS words
    FROM folded_documents
), numbered AS (
    SELECT position, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM sets
), shingles AS MATERIALIZED (
    SELECT DISTINCT position, string_agg(word, ' ') OVER (
        PARTITION BY position ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
    ) AS shingle
    FROM numbered QUALIFY place <= greatest(n - 3, 1)
), sizes AS (
    SELECT position, count(*) AS size FROM shingles GROUP BY position
), shared AS (
    SELECT a.position AS one, b.position AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM shared
    JOIN sizes a ON a.position = one JOIN sizes b ON b.position = other
    WHERE 100 * common >= 80 * (a.size + b.size - common)
), reached(position, doc_id) AS (
    SELECT position, doc_id FROM sets
    UNION
    SELECT other, doc_id FROM reached JOIN links ON one = position
), smallest AS (
    SELECT position, min(doc_id) AS component_id FROM reached GROUP BY position
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id,
       doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sets JOIN smallest USING (position) LEFT JOIN sizes USING (position)
