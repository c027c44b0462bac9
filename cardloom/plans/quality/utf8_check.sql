-- Each card value that holds U+FFFD.
WITH cells AS (
    SELECT row_id, snapshot_date, card_id, field, value
    FROM (SELECT *, id AS card_id FROM raw_cards) UNPIVOT (value FOR field IN (
        id, artist, availability, borderColor, colors, convertedManaCost, edhrecRank, finishes,
        flavorText, keywords, layout, manaCost, manaValue, multiverseId, name, number, power,
        rarity, setCode, subtypes, supertypes, text, toughness, type, types
    ))
)
SELECT row_id, field, snapshot_date, card_id AS id,
    (length(value) - length(replace(value, chr(65533), '')))::INTEGER AS damaged_chars,
    instr(value, chr(65533))::INTEGER AS first_position
FROM cells
WHERE contains(value, chr(65533))
