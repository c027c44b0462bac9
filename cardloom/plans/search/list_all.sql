-- The served cards in list order. Ids are compared to twelve decimal places here.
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
)
SELECT position, (position - 1) // 100 + 1 AS page, * EXCLUDE (position) FROM listed
