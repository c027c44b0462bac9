-- The cards on each distinct page that was asked for.
WITH listed AS (
    SELECT *, row_number() OVER (ORDER BY
        CASE WHEN regexp_full_match(id, '[+-]?[0-9]+(\.[0-9]*)?')
            THEN TRY_CAST(id AS DECIMAL(38, 12)) END,
        id, artist, availability, borderColor, colors, convertedManaCost, edhrecRank, finishes,
        flavorText, keywords, layout, manaCost, manaValue, multiverseId, name, number, power,
        rarity, setCode, subtypes, supertypes, text, toughness, type, types, partition_year,
        partition_month, partition_day
    ) AS position
    FROM served_cards
), pages AS (
    SELECT DISTINCT
        CASE WHEN r.page IS NULL THEN 1
            WHEN regexp_full_match(r.page, '[0-9]{1,9}')
                THEN nullif(r.page::INTEGER, 0) END AS page,
        CASE WHEN r.pageSize IS NULL THEN 100
            WHEN regexp_full_match(r.pageSize, '[0-9]{1,9}')
                THEN nullif(r.pageSize::INTEGER, 0) END AS page_size
    FROM api_requests r
    WHERE route = 'list' AND (r.page IS NOT NULL OR r.pageSize IS NOT NULL)
)
SELECT page, page_size, (position - (page::BIGINT - 1) * page_size)::INTEGER AS slot,
    id, name, artist, setCode
FROM pages
JOIN listed ON position > (page::BIGINT - 1) * page_size AND position <= page::BIGINT * page_size
