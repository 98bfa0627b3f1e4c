-- Each document's score under the root of the suffix tree: add-one counts of the training folds.
-- DuckDB has no CRC-32, so the fold is worked out bit by bit, with the polynomial 0xEDB88320.
WITH folds AS (
    SELECT doc_id, text, xor(4294967295, list_reduce(
        flatten([[ascii(digit)::BIGINT >> k & 1 FOR k IN range(8)]
            FOR digit IN string_split(doc_id::VARCHAR, '')]),
        lambda crc, one: xor(crc >> 1, (xor(crc, one) & 1) * 3988292384),
        4294967295
    )) % 7 = 2 AS held_out
    FROM documents
), tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ), '')) AS token
    FROM folds
), vocabulary AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM vocabulary
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN vocabulary USING (token), totals
GROUP BY doc_id, held_out, n
