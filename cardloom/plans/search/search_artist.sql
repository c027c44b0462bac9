-- Each distinct artist search with every card that it finds.
SELECT term, id, name, artist, setCode
FROM (SELECT DISTINCT term, lower(term) AS needle FROM api_requests WHERE route = 'artist')
JOIN (SELECT *, lower(artist) AS haystack FROM served_cards) ON contains(haystack, needle)
