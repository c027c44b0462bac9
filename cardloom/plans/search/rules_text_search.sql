-- BM25 of three words over the rules texts.
WITH documents AS (
    SELECT row_number() OVER () AS document, id, name,
        regexp_extract_all(lower(text), '[\p{L}\p{Nd}]+') AS tokens
    FROM served_cards
    WHERE text IS NOT NULL
), corpus AS (
    SELECT count(*) AS n, avg(len(tokens)) AS mean_length FROM documents
), hits AS (
    SELECT document, id, name, length, count(*) AS tf, count(*) OVER (PARTITION BY word) AS df
    FROM (SELECT document, id, name, len(tokens) AS length, unnest(tokens) AS word FROM documents)
    WHERE word IN ('siphon', 'vigor', 'rival')
    GROUP BY document, id, name, length, word
)
SELECT id, name, count(*)::INTEGER AS matched_words,
    sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2
        / (tf + 1.2 * (0.25 + 0.75 * length / mean_length))) AS score
FROM hits, corpus
GROUP BY document, id, name
