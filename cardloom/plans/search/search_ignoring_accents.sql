-- Searches on text without accents. For Latin letters strip_accents is the same folding.
WITH terms AS (
    SELECT DISTINCT route, term, strip_accents(lower(term)) AS needle
    FROM api_requests
    WHERE route IN ('name', 'artist')
), stored AS (
    SELECT route, value, strip_accents(lower(value)) AS haystack, count(*) AS cards
    FROM served_cards UNPIVOT (value FOR route IN (name, artist))
    GROUP BY route, value
)
SELECT terms.route, term, value, cards, contains(lower(value), lower(term)) AS plain_hit
FROM terms JOIN stored ON terms.route = stored.route AND contains(haystack, needle)
