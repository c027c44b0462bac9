-- The first ten names that contain each typed text, and the number of all.
SELECT term, (row_number() OVER (PARTITION BY term ORDER BY name))::INTEGER AS position, name,
    count(*) OVER (PARTITION BY term) AS matches
FROM (SELECT DISTINCT term, lower(term) AS needle FROM api_requests WHERE route = 'autocomplete')
JOIN (SELECT DISTINCT name, lower(name) AS haystack FROM served_cards) ON contains(haystack, needle)
QUALIFY position <= 10
