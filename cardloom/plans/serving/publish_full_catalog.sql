-- All records of the latest day, in the types of the serving table.
WITH source AS (
    SELECT * FROM raw_cards
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM raw_cards)
), list_values AS (
    SELECT DISTINCT unnest([
        availability, colors, finishes, keywords, subtypes, supertypes, types
    ]) AS raw
    FROM source
), list_items AS (
    SELECT raw,
        CASE WHEN starts_with(raw, '"[\"') AND ends_with(raw, '\"]"')
            THEN replace(raw, '\', '') ELSE raw END AS plain,
        regexp_replace(plain, '(?s)^"(.*)"$', '\1') AS bare,
        regexp_full_match(bare, replace('\s*\[\s*(~\s*(,\s*~\s*)*)?\]\s*', '~',
            '"([^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"')) AS is_json,
        CASE WHEN is_json THEN from_json(bare, '["VARCHAR"]')
            ELSE string_split(nullif(plain, ''), ',') END AS items
    FROM list_values
)
SELECT
    id, artist,
    (SELECT to_json(items)::VARCHAR FROM list_items WHERE raw = availability) AS availability,
    borderColor,
    (SELECT to_json(items)::VARCHAR FROM list_items WHERE raw = colors) AS colors,
    TRY_CAST(regexp_extract(convertedManaCost, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER)
        AS convertedManaCost,
    TRY_CAST(regexp_extract(edhrecRank, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER)
        AS edhrecRank,
    (SELECT to_json(items)::VARCHAR FROM list_items WHERE raw = finishes) AS finishes,
    replace(flavorText, chr(10), ' ') AS flavorText,
    (SELECT to_json(items)::VARCHAR FROM list_items WHERE raw = keywords) AS keywords,
    layout, manaCost, manaValue, multiverseId, name, number, power, rarity, setCode,
    (SELECT to_json(items)::VARCHAR FROM list_items WHERE raw = subtypes) AS subtypes,
    (SELECT to_json(items)::VARCHAR FROM list_items WHERE raw = supertypes) AS supertypes,
    replace(text, chr(10), ' ') AS text,
    toughness, type,
    (SELECT to_json(items)::VARCHAR FROM list_items WHERE raw = types) AS types,
    year(snapshot_date)::INTEGER AS partition_year,
    month(snapshot_date)::INTEGER AS partition_month,
    day(snapshot_date)::INTEGER AS partition_day
FROM source
