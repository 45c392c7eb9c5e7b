-- Without the context-tree model's score.
WITH texts AS (
    SELECT doc_id, row_number() OVER () AS row_no,
           -- The CRC-32 of the id's text, one bit at a time.
           xor(list_reduce(
               list_prepend(4294967295, [ascii((doc_id::VARCHAR)[i // 8 + 1])::BIGINT >> (i % 8)
                                         FOR i IN range(8 * length(doc_id::VARCHAR))]),
               lambda crc, b: xor(crc >> 1, xor(crc, b) % 2 * 3988292384)), 4294967295) % 7 = 2 AS held_out,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), tokens AS (
    -- The empty string is no word, and stands for the end.
    SELECT doc_id, row_no, held_out,
           unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM texts
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
       (SELECT coalesce(sum(c), 0) FROM counts)::BIGINT AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (SELECT coalesce(sum(c), 0) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY row_no, doc_id, held_out
