-- Each search with the lookups of its session in the next minute.
WITH requests AS (SELECT DISTINCT * FROM api_requests)
SELECT search.request_id, search.route, search.term, count(lookup.request_id) AS lookups,
    first(lookup.request_id ORDER BY lookup.requested_at, lookup.request_id) AS first_lookup_id
FROM (FROM requests WHERE route IN ('name', 'artist')) search
LEFT JOIN (FROM requests WHERE route IN ('id', 'multiverseId')) lookup
    ON lookup.session_id = search.session_id
    AND lookup.requested_at > search.requested_at
    AND lookup.requested_at <= search.requested_at + INTERVAL 60 SECOND
GROUP BY ALL
