-- Each lookup once, with the number of its cards and their least name.
WITH requests AS (SELECT DISTINCT * FROM api_requests),
keys AS (FROM served_cards UNPIVOT (term FOR route IN (id, multiverseId)))
SELECT request_id, route, term, count(keys.term) AS matches, min(name) AS name
FROM requests LEFT JOIN keys USING (route, term)
WHERE route IN ('id', 'multiverseId')
GROUP BY request_id, route, term
