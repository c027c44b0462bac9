-- Each id and multiverse id that was asked for, with all its cards or with none.
WITH terms AS (
    SELECT route, term, count(DISTINCT request_id) AS requests
    FROM api_requests
    WHERE term IS NOT NULL
    GROUP BY route, term
)
SELECT terms.*, id IS NOT NULL AS found, served_cards.*
FROM terms LEFT JOIN served_cards ON id = term
WHERE route = 'id'
UNION ALL
SELECT terms.*, multiverseId IS NOT NULL, served_cards.*
FROM terms LEFT JOIN served_cards ON multiverseId = term
WHERE route = 'multiverseId'
