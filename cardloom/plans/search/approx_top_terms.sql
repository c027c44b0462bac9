-- The terms with at least half a percent of their route's requests.
SELECT route, lower(r.term) AS term, count(DISTINCT request_id) AS estimate,
    (sum(estimate) OVER (PARTITION BY route))::BIGINT AS route_requests
FROM api_requests r
WHERE route IN ('id', 'multiverseId', 'name', 'artist', 'autocomplete') AND r.term IS NOT NULL
GROUP BY route, lower(r.term)
QUALIFY estimate * 200 >= route_requests
