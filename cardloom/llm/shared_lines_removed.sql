-- Every line, without those whose key five documents hold, except in the last of them.
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
),
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM lines
),
shared AS (
    SELECT key, max(doc_id) AS owner
    FROM keyed
    GROUP BY key
    HAVING length(key) >= 40 AND count(DISTINCT doc_id) >= 5
)
SELECT
    doc_id,
    count(*) AS n_lines,
    count(*) FILTER (owner <> doc_id) AS n_dropped,
    sha256(coalesce(
        string_agg(line, chr(10) ORDER BY place) FILTER (owner IS NULL OR owner = doc_id), ''
    )) AS kept_sha256
FROM keyed
LEFT JOIN shared USING (key)
GROUP BY doc_id
