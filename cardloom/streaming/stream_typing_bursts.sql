-- Each session's keystrokes, cut wherever more than three seconds pass.
WITH requests AS (SELECT DISTINCT * FROM api_requests),
marked AS (
    SELECT *,
        coalesce(requested_at > lag(requested_at) OVER typing + INTERVAL 3 SECOND, true) AS opens
    FROM requests
    WHERE route = 'autocomplete' AND session_id IS NOT NULL
    WINDOW typing AS (PARTITION BY session_id ORDER BY requested_at, request_id)
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY session_id ORDER BY requested_at, request_id)
        AS burst
    FROM marked
)
SELECT session_id, min(requested_at) AS started_at, max(requested_at) AS ended_at,
    count(*) AS keystrokes, last(term ORDER BY requested_at, request_id) AS final_term
FROM numbered
GROUP BY session_id, burst
