WITH sources AS (
    SELECT false AS is_item, row_number() OVER () AS row_no, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, 0, item_id, text FROM benchmark
),
terms AS MATERIALIZED (
    SELECT is_item, row_no, id, term, count(*) AS tf
    FROM (
        SELECT is_item, row_no, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
        )) AS term
        FROM sources
    )
    GROUP BY ALL
),
postings AS (
    SELECT
        row_no,
        id AS doc_id,
        term,
        tf,
        (sum(tf) OVER (PARTITION BY row_no))::BIGINT AS length,
        count(*) OVER (PARTITION BY term) AS holders,
        (SELECT count(DISTINCT row_no) FROM terms WHERE NOT is_item) AS n_docs,
        (SELECT sum(tf)::BIGINT FROM terms WHERE NOT is_item) AS n_terms
    FROM terms
    WHERE NOT is_item
),
scores AS (
    SELECT items.id AS item_id, doc_id, sum(
        floor(1000 * ln((2 * n_docs + 2) / (2 * holders + 1)))::BIGINT
        * (1000000000 * p.tf // (1000 * p.tf + 20 * (50 + 50 * length * n_docs // n_terms)))
    )::BIGINT AS score
    FROM terms AS items JOIN postings AS p USING (term)
    WHERE items.is_item
    GROUP BY items.id, p.row_no, doc_id
)
SELECT
    item_id,
    (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id NULLS LAST))::INT AS rank,
    doc_id,
    score
FROM scores
WHERE score > 0
QUALIFY rank <= 50
