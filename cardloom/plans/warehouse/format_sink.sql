-- The latest cleansed snapshot, once as Parquet and once as # text.
WITH cleansed AS (
    SELECT
        row_id, strftime(snapshot_date, '%Y/%m/%d') AS folder,
        id, artist,
        CASE WHEN starts_with(availability, '"[\"') AND ends_with(availability, '\"]"')
            THEN replace(availability, '\', '') ELSE availability END AS availability,
        borderColor,
        CASE WHEN starts_with(colors, '"[\"') AND ends_with(colors, '\"]"')
            THEN replace(colors, '\', '') ELSE colors END AS colors,
        convertedManaCost, edhrecRank,
        CASE WHEN starts_with(finishes, '"[\"') AND ends_with(finishes, '\"]"')
            THEN replace(finishes, '\', '') ELSE finishes END AS finishes,
        replace(flavorText, chr(10), ' ') AS flavorText,
        CASE WHEN starts_with(keywords, '"[\"') AND ends_with(keywords, '\"]"')
            THEN replace(keywords, '\', '') ELSE keywords END AS keywords,
        layout, manaCost, manaValue, multiverseId, name, number, power, rarity, setCode,
        CASE WHEN starts_with(subtypes, '"[\"') AND ends_with(subtypes, '\"]"')
            THEN replace(subtypes, '\', '') ELSE subtypes END AS subtypes,
        CASE WHEN starts_with(supertypes, '"[\"') AND ends_with(supertypes, '\"]"')
            THEN replace(supertypes, '\', '') ELSE supertypes END AS supertypes,
        replace(text, chr(10), ' ') AS text,
        toughness, type,
        CASE WHEN starts_with(types, '"[\"') AND ends_with(types, '\"]"')
            THEN replace(types, '\', '') ELSE types END AS types
    FROM raw_cards
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM raw_cards)
)
SELECT 'parquet' AS format, * FROM cleansed
UNION ALL
SELECT 'csv', row_id, nullif(COLUMNS(* EXCLUDE (row_id)), '\N') FROM cleansed
