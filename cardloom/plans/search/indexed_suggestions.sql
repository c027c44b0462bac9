-- The first ten names and the first ten artists that contain each typed text, with their cards.
SELECT field, term,
    (row_number() OVER (PARTITION BY field, term ORDER BY value))::INTEGER AS position,
    value, cards, count(*) OVER (PARTITION BY field, term) AS matches
FROM (SELECT DISTINCT term, lower(term) AS needle FROM api_requests WHERE route = 'autocomplete')
JOIN (
    SELECT field, value, lower(value) AS haystack, count(*) AS cards
    FROM (
        SELECT 'name' AS field, name AS value FROM served_cards
        UNION ALL
        SELECT 'artist', artist FROM served_cards
    )
    GROUP BY field, value
) ON contains(haystack, needle)
QUALIFY position <= 10
