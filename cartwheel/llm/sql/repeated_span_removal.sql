WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS position, doc_id,
           regexp_extract_all(hex(encode(coalesce(text, ''))), '..') AS bytes
    FROM documents
), strings AS (
    SELECT *, string_agg(byte, '') OVER (
        PARTITION BY position ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
    ) AS string
    FROM (SELECT position, doc_id, unnest(bytes) AS byte, generate_subscripts(bytes, 1) AS place FROM texts)
), starts AS (
    SELECT position, place, byte,
           coalesce(length(string) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY string), false) AS repeated
    FROM strings
), covered AS (
    SELECT *, bool_or(repeated) OVER (own ROWS 49 PRECEDING) AS removed,
           coalesce(bool_or(repeated) OVER (own ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING), false) AS follows
    FROM starts WINDOW own AS (PARTITION BY position ORDER BY place)
), totals AS (
    SELECT position, count(*) FILTER (removed) AS n_removed,
           count(*) FILTER (removed AND NOT follows) AS n_spans,
           string_agg(byte, '' ORDER BY place) FILTER (NOT removed) AS kept
    FROM covered GROUP BY position
)
SELECT doc_id, len(bytes) AS n_bytes, coalesce(totals.n_removed, 0) AS n_removed,
       coalesce(totals.n_spans, 0) AS n_spans, sha256(unhex(coalesce(kept, ''))) AS kept_sha256
FROM texts LEFT JOIN totals USING (position)
