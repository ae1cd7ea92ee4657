WITH tokens AS (
    -- The empty text stands for the end of a document.
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ), '')) AS token
    FROM (SELECT *, crc32(doc_id::VARCHAR) % 10 = 0 AS held_out FROM documents)
),
counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY ALL
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
    (SELECT sum(seen) FROM counts) AS train_tokens,
    sum(log10(
        (coalesce(seen, 0) + 0.1) / (SELECT sum(seen) + 0.1 * (count(*) + 1) FROM counts)
    )) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
