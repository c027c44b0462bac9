-- Each distinct name or artist search with every card that it finds.
SELECT field, term, id, name, artist, setCode
FROM (SELECT DISTINCT route AS field, term, lower(term) AS needle FROM api_requests)
JOIN (
    SELECT 'name' AS field, lower(name) AS haystack, * FROM served_cards
    UNION ALL
    SELECT 'artist', lower(artist), * FROM served_cards
) USING (field)
WHERE contains(haystack, needle)
