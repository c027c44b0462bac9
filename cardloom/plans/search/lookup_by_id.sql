-- Each id that was asked for, with all its cards or with none.
WITH terms AS (
    SELECT term, count(DISTINCT request_id) AS requests
    FROM api_requests
    WHERE route = 'id' AND term IS NOT NULL
    GROUP BY term
)
SELECT term, requests, id IS NOT NULL AS found, served_cards.*
FROM terms LEFT JOIN served_cards ON id = term
