-- Per route, the requests that keep all, some or none of their results under the id cap.
WITH cards AS (
    SELECT field, value, name, id,
        CASE WHEN field IN ('name', 'artist') THEN lower(value) END AS haystack
    FROM (SELECT id, name, unnest(['id', 'multiverseId', 'name', 'artist']) AS field,
            unnest([id, multiverseId, name, artist]) AS value
        FROM served_cards)
), terms AS (
    SELECT DISTINCT route, term, lower(term) AS needle,
        replace(route, 'autocomplete', 'name') AS field
    FROM api_requests
), hits AS (
    SELECT route, term, id, name FROM terms JOIN cards USING (field)
    WHERE field IN ('id', 'multiverseId') AND value = term
    UNION ALL
    SELECT route, term, id, name
    FROM terms JOIN (FROM cards WHERE haystack IS NOT NULL) cards USING (field)
    WHERE contains(haystack, needle)
), sizes AS (
    SELECT route, term, count(*) AS cards, count(*) FILTER (
        CASE WHEN regexp_full_match(id, '[+-]?[0-9]+(\.[0-9]*)?')
            THEN TRY_CAST(id AS DECIMAL(38, 12)) END
        <= 1000
    ) AS capped
    FROM hits
    GROUP BY ALL
), requests AS (SELECT DISTINCT * FROM api_requests)
SELECT route, count(*) AS requests,
    count(*) FILTER (cards IS NULL) AS unanswered,
    count(*) FILTER (capped = cards) AS intact,
    count(*) FILTER (capped > 0 AND capped < cards) AS reduced,
    count(*) FILTER (capped = 0) AS lost
FROM requests LEFT JOIN sizes USING (route, term)
WHERE route IN ('id', 'multiverseId', 'name', 'artist') AND term IS NOT NULL
GROUP BY route
