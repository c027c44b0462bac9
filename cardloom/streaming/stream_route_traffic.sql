-- Requests per hour and route, with those that were logged late counted apart.
WITH requests AS (
    SELECT DISTINCT request_id, session_id, date_trunc('hour', requested_at) AS hour_start,
        CASE WHEN route IN ('list', 'id', 'multiverseId', 'name', 'artist', 'autocomplete')
            THEN route ELSE 'other' END AS route,
        logged_at > requested_at + INTERVAL 1 HOUR AS late
    FROM api_requests
)
SELECT hour_start, route, count(*) FILTER (NOT late) AS requests,
    count(DISTINCT session_id) FILTER (NOT late) AS sessions,
    count(*) FILTER (late) AS late_requests
FROM requests
GROUP BY ALL
