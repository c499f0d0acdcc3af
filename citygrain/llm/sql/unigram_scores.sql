-- The unigram baseline of `language_model_scores`: every column but the context-mixing model's.
WITH texts AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words,
           -- CRC-32 of the id's digits, bit by bit.
           xor(list_reduce(
               flatten([[(ascii(digit) >> place) & 1 FOR place IN range(8)]
                        FOR digit IN string_split(doc_id::VARCHAR, '')]),
               lambda crc, b: xor(crc >> 1, xor(crc & 1, b) * 3988292384), 4294967295),
               4294967295) % 7 = 2 AS held_out
    FROM documents
),
-- A space stands for the end of a text, since no word holds one.
tokens AS (SELECT doc_id, held_out, unnest(list_append(words, ' ')) AS token FROM texts),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id,
       held_out,
       count(*) AS n_tokens,
       count(c) AS n_known,
       (SELECT n FROM totals) AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (SELECT n + v + 1 FROM totals))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
