-- The outcome of each request and the size of its answer.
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
    SELECT route, term, count(*) AS cards, count(DISTINCT name) AS names FROM hits GROUP BY ALL
), requests AS (
    SELECT DISTINCT request_id, route, term, page IS NULL AND pageSize IS NULL AS unpaged,
        CASE WHEN page IS NULL THEN 1
            WHEN regexp_full_match(page, '[0-9]{1,9}') THEN nullif(page::INTEGER, 0) END AS page_no,
        CASE WHEN pageSize IS NULL THEN 100
            WHEN regexp_full_match(pageSize, '[0-9]{1,9}')
                THEN nullif(pageSize::INTEGER, 0) END AS page_size,
        (SELECT count(*) FROM served_cards) AS total
    FROM api_requests
)
SELECT request_id, route,
    CASE WHEN route = 'list'
            THEN CASE WHEN page_no IS NULL OR page_size IS NULL THEN 'bad_request' ELSE 'ok' END
        WHEN route IN ('id', 'multiverseId', 'name', 'artist', 'autocomplete')
            THEN CASE WHEN term IS NULL THEN 'bad_request' ELSE 'ok' END
        ELSE 'unknown_route' END AS status,
    CASE WHEN status <> 'ok' THEN NULL
        WHEN route = 'list' AND unpaged THEN total
        WHEN route = 'list'
            THEN greatest(least(total - (page_no::BIGINT - 1) * page_size, page_size), 0)
        WHEN route = 'autocomplete' THEN coalesce(names, 0)
        ELSE coalesce(cards, 0) END AS results
FROM requests LEFT JOIN sizes USING (route, term)
