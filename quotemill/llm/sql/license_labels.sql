-- Without the labels and the score that notices add.
WITH texts AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS row_no,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts
), phrases AS (
    SELECT row_no, place, string_agg(word, ' ') OVER (
               PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) || ' ' AS ahead
    FROM placed
), found AS (
    SELECT row_no, place, CASE
               WHEN starts_with(ahead, 'gnu general public license ') THEN 'gpl'
               WHEN starts_with(ahead, 'apache license ') THEN 'apache'
               WHEN starts_with(ahead, 'cc by ') THEN 'cc-by'
               WHEN starts_with(ahead, 'mit license ') THEN 'mit' END AS family
    FROM phrases
), summary AS (
    SELECT row_no, count(*) AS n_base, min(place) AS first_word, max(place) AS last_word,
           string_agg(DISTINCT family, ',' ORDER BY family) AS base_labels
    FROM found WHERE family IS NOT NULL GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
       coalesce(base_labels, '') AS base_labels
FROM texts LEFT JOIN summary USING (row_no)
