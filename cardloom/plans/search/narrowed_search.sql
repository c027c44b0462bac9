-- Each distinct pair of a visit's last name and artist search of a day, with the cards of both.
WITH visits AS (
    SELECT
        last(term ORDER BY requested_at, request_id) FILTER (route = 'name') AS name_term,
        last(term ORDER BY requested_at, request_id) FILTER (route = 'artist') AS artist_term
    FROM api_requests
    WHERE session_id IS NOT NULL AND term IS NOT NULL
    GROUP BY session_id, requested_at::DATE
)
SELECT name_term, artist_term, id, name, artist, setCode
FROM (SELECT DISTINCT * FROM visits)
JOIN served_cards
    ON contains(lower(name), lower(name_term)) AND contains(lower(artist), lower(artist_term))
