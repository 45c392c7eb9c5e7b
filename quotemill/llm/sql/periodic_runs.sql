WITH texts AS MATERIALIZED (
    SELECT
        row_number() OVER () AS row_no,
        doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS word_list
    FROM documents
),
placed AS MATERIALIZED (
    SELECT row_no, len(word_list) AS n, unnest(word_list) AS word, unnest(range(n)) AS place
    FROM texts
),
echoes AS (
    SELECT a.row_no, a.place, b.place - a.place AS period
    FROM placed AS a JOIN placed AS b USING (row_no, word)
    WHERE b.place > a.place AND 3 * (b.place - a.place) <= a.n
),
stretches AS (
    SELECT row_no, period, min(place) AS start, count(*) + period AS length
    FROM (
        SELECT *, place - row_number() OVER (PARTITION BY row_no, period ORDER BY place) AS island
        FROM echoes
    )
    GROUP BY row_no, period, island
),
loops AS MATERIALIZED (
    SELECT row_no, start, length, min(period) AS period
    FROM stretches
    WHERE length >= greatest(24, 3 * period)
    GROUP BY ALL
),
summaries AS (
    SELECT
        row_no,
        count(*) AS n_runs,
        first(struct_pack(start, length, period) ORDER BY length / period DESC, start, period) AS top,
        string_agg(concat(start, ',', length, ',', period, chr(10)), '' ORDER BY start, period)
            AS listing
    FROM loops
    GROUP BY row_no
),
collapsed AS (
    SELECT row_no, string_agg(word, ' ' ORDER BY place) AS kept
    FROM placed
    ANTI JOIN (SELECT row_no, unnest(range(start + period, start + length)) AS place FROM loops)
        USING (row_no, place)
    GROUP BY row_no
)
SELECT
    doc_id,
    coalesce(n_runs, 0) AS n_runs,
    top.start,
    top.length,
    top.period,
    1000 * top.length // top.period AS exponent_milli,
    sha256(coalesce(listing, '')) AS runs_sha256,
    sha256(coalesce(kept, '')) AS collapsed_sha256
FROM texts LEFT JOIN summaries USING (row_no) LEFT JOIN collapsed USING (row_no)
