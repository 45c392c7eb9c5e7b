WITH pieces AS (
    SELECT file_id, unnest(lines) AS piece, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT file_id, string_split(content, chr(10)) AS lines FROM csv_files)
), counted AS (
    -- A line starts a record if the lines before it hold an even number of quotes.
    SELECT *, coalesce(sum(len(piece) - len(replace(piece, '"', ''))) OVER earlier, 0) % 2 = 0 AS starts
    FROM pieces
    WINDOW earlier AS (PARTITION BY file_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), records AS (
    SELECT file_id, place, regexp_replace(string_agg(piece, chr(10) ORDER BY line_no), '\r$', '') AS record
    FROM (SELECT *, count_if(starts) OVER (PARTITION BY file_id ORDER BY line_no) AS place FROM counted)
    GROUP BY ALL
), split AS (
    SELECT
        file_id, place,
        list_transform(
            regexp_extract_all(record || ',', '((?:"[^"]*")+|[^,]*),', 1),
            lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
        ) AS fields
    FROM records
    WHERE record <> ''
)
SELECT
    file_id, layout, len(fields) AS n_fields,
    CAST(row_number() OVER (PARTITION BY file_id ORDER BY place) AS INTEGER) AS record_no,
    CASE
        WHEN list_has_any(header, ['GoldType', 'gold_type'])
        THEN nullif(fields[coalesce(list_position(header, 'GoldType'), list_position(header, 'gold_type'))], '')
        ELSE instrument
    END AS instrument,
    nullif(fields[coalesce(list_position(header, 'Buy'), list_position(header, 'buy_price'))], '') AS buy,
    nullif(fields[coalesce(list_position(header, 'Sell'), list_position(header, 'sell_price'))], '') AS sell,
    nullif(fields[coalesce(list_position(header, 'Timestamp'), list_position(header, 'timestamp'))], '') AS stamp
FROM (SELECT *, first(fields) OVER (PARTITION BY file_id ORDER BY place) AS header FROM split)
JOIN csv_files USING (file_id)
WHERE fields <> header
