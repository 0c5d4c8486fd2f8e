WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS position, doc_id, source, coalesce(text, '') AS body,
           dense_rank() OVER (ORDER BY doc_id, coalesce(text, '')) AS document,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), triples AS (
    SELECT position, place, list(word) OVER (
        PARTITION BY position ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING
    ) AS triple
    FROM (SELECT position, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), repeats AS (
    SELECT position, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM triples QUALIFY count(*) OVER (PARTITION BY position, triple) > 1), range(3) steps(step)
    GROUP BY position
), worded_lines AS (
    SELECT position, document, source, line, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS words,
           regexp_replace(lower(array_to_string(words, ' ')), '[0-9]', '0', 'g') AS normal
    FROM (SELECT position, document, source, unnest(string_split(body, chr(10))) AS line FROM texts)
    WHERE len(words) > 0
), judged_lines AS (
    SELECT *, count(DISTINCT document) OVER (PARTITION BY source, normal) AS having_it,
           count(DISTINCT document) OVER (PARTITION BY source) AS in_host,
           having_it > 3 AND (having_it > 200 OR 100 * having_it > in_host) AS removed
    FROM worded_lines
), line_counts AS (
    SELECT position, count(*) - count(DISTINCT line) AS n_dup_lines,
           count(*) FILTER (removed) AS n_removed_lines,
           sum(len(words)) FILTER (removed) AS n_removed_words
    FROM judged_lines GROUP BY position
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       coalesce(l.n_dup_lines, 0) AS n_dup_lines, coalesce(r.n_repeat_words, 0) AS n_repeat_words,
       len(words) < 50 OR 100 * coalesce(r.n_repeat_words, 0) > 50 * len(words) AS base_failed,
       NOT base_failed AND 2 * coalesce(l.n_removed_words, 0) <= len(words) AS kept,
       coalesce(l.n_removed_lines, 0) AS n_removed_lines,
       coalesce(l.n_removed_words, 0)::BIGINT AS n_removed_words
FROM texts LEFT JOIN repeats r USING (position) LEFT JOIN line_counts l USING (position)
