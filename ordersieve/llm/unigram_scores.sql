-- The columns of language_model_scores that follow from word counts alone.
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(words, ' end')) AS token
    FROM (
        SELECT
            doc_id,
            regexp_extract_all(
                translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                '[^\x20\x09-\x0D]+'
            ) AS words,
            -- CRC-32 of the id's text, one bit at a time.
            xor(4294967295, list_reduce(
                list_transform(
                    range(8 * length(doc_id::VARCHAR)),
                    lambda n: (ascii(substr(doc_id::VARCHAR, n // 8 + 1)) >> (n % 8)) & 1
                ),
                lambda crc, digit: xor(crc >> 1, (xor(crc, digit) & 1) * 3988292384),
                4294967295
            )) % 5 = 1 AS held_out
        FROM documents
    )
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
SELECT
    doc_id,
    held_out,
    count(*) AS n_tokens,
    count(c) AS n_known,
    (SELECT coalesce(sum(c), 0) FROM counts)::BIGINT AS train_tokens,
    sum(log10(
        (coalesce(c, 0) + 0.5) / (SELECT coalesce(sum(c), 0) + 0.5 * (count(*) + 1) FROM counts)
    )) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
