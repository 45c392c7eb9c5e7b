WITH texts AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS row_no,
           ' ' || regexp_replace(lower(coalesce(text, '')), '[^\pL\pM\pN]+', ' ', 'g') || ' ' AS spaced
    FROM documents
), items AS (
    SELECT row_number() OVER () AS item_no, words
    FROM (SELECT DISTINCT item_id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM benchmark)
    WHERE len(words) > 0
), shingles AS MATERIALIZED (
    SELECT item_no, len(own) AS size, unnest(own) AS shingle
    FROM (SELECT item_no, list_distinct([' ' || array_to_string(words[i:i + 4], ' ') || ' '
                                         FOR i IN range(1, greatest(len(words) - 3, 2))]) AS own
          FROM items)
), matches AS (
    SELECT row_no, item_no, count(*) / size AS containment
    FROM texts JOIN shingles ON contains(spaced, shingle)
    GROUP BY row_no, item_no, size HAVING 100 * count(*) >= 80 * size
)
SELECT doc_id, count(item_no) > 0 AS contaminated, count(item_no) AS n_items,
       coalesce(max(containment), 0) AS containment
FROM texts LEFT JOIN matches USING (row_no)
GROUP BY row_no, doc_id
