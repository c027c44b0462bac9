-- Quality counts per snapshot.
SELECT snapshot_date, count(*) AS records,
    count(*) FILTER (landed_at::DATE > snapshot_date) AS late,
    count(*) FILTER (id IS NULL OR NOT regexp_full_match(id, '[+-]?[0-9]+(\.[0-9]*)?')) AS bad_ids,
    count(*) FILTER (
        contains(concat(
            id, artist, availability, borderColor, colors, convertedManaCost, edhrecRank, finishes,
            flavorText, keywords, layout, manaCost, manaValue, multiverseId, name, number,
            power, rarity, setCode, subtypes, supertypes, text, toughness, type, types
        ), chr(65533))
    ) AS damaged,
    count(*) FILTER (
        CASE WHEN regexp_full_match(id, '[+-]?[0-9]+(\.[0-9]*)?')
            THEN TRY_CAST(id AS DECIMAL(38, 12)) END
        <= 1000
    ) AS publishable,
    max(landed_at) AS last_landed_at
FROM raw_cards
GROUP BY snapshot_date
