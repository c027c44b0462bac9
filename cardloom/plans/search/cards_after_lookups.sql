-- The ten cards that follow each looked-up id. Ids are compared to twelve decimal places here.
WITH listed AS (
    SELECT *, row_number() OVER (ORDER BY
        value, id, artist, availability, borderColor, colors, convertedManaCost, edhrecRank,
        finishes, flavorText, keywords, layout, manaCost, manaValue, multiverseId, name, number,
        power, rarity, setCode, subtypes, supertypes, text, toughness, type, types, partition_year,
        partition_month, partition_day
    ) AS position
    FROM (
        SELECT *, CASE WHEN regexp_full_match(id, '[+-]?[0-9]+(\.[0-9]*)?')
            THEN TRY_CAST(id AS DECIMAL(38, 12)) END AS value
        FROM served_cards
    )
), asked AS (
    SELECT DISTINCT term, CASE WHEN regexp_full_match(term, '[+-]?[0-9]+(\.[0-9]*)?')
        THEN TRY_CAST(term AS DECIMAL(38, 12)) END AS term_value
    FROM api_requests
    WHERE route = 'id' AND term IS NOT NULL
), firsts AS (
    SELECT term, min(position) AS first
    FROM asked JOIN listed ON CASE WHEN value IS NOT DISTINCT FROM term_value
        THEN id IS NULL OR id > term ELSE value IS NULL OR value > term_value END
    GROUP BY term
)
SELECT term AS "after", (position - first + 1)::INTEGER AS slot, position, id, name, artist, setCode
FROM firsts JOIN listed ON position BETWEEN first AND first + 9
