WITH RECURSIVE texts AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS row_no,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT row_no, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT row_no, string_agg(word, ' ') OVER (
               PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed QUALIFY shingle IS NOT NULL AND place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT row_no, count(*) AS size FROM shingles GROUP BY row_no
), links AS MATERIALIZED (
    SELECT here, there
    FROM (SELECT a.row_no AS here, b.row_no AS there, count(*) AS common
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.row_no = here
    JOIN sizes y ON y.row_no = there
    WHERE 100 * common >= 80 * (x.size + y.size - common)
), reached (row_no, other_id) AS (
    SELECT row_no, doc_id FROM texts
    UNION
    SELECT there, other_id FROM reached JOIN links ON here = row_no
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other_id) AS component_id
FROM texts JOIN reached USING (row_no) LEFT JOIN sizes USING (row_no)
GROUP BY row_no, doc_id, size
