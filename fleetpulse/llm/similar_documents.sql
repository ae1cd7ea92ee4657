WITH occurrences AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[a-z0-9\x80-\x{10FFFF}]+'
    )) AS term
    FROM documents
),
postings AS (
    SELECT doc_id, term, count(*) AS tf,
        sum(count(*)) OVER (PARTITION BY doc_id) AS words,
        count(*) OVER (PARTITION BY term) AS df,
        (SELECT count(*) FROM documents) AS n,
        sum(count(*)) OVER () AS all_words
    FROM occurrences
    GROUP BY doc_id, term
),
scored AS (
    SELECT q.doc_id AS query_id, d.doc_id,
        round(sum(
            q.tf * ln(1 + (d.n - d.df + 0.5) / (d.df + 0.5))
            * d.tf * 2.2 / (d.tf + 1.2 * (0.25 + 0.75 * d.words / (d.all_words / d.n)))
        ), 6) AS score
    FROM postings q JOIN postings d USING (term)
    WHERE q.doc_id % 20 = 0
    GROUP BY ALL
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id) AS rank,
    doc_id, score
FROM scored
QUALIFY rank <= 10
