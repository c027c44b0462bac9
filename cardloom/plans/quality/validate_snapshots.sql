-- The rules that each raw record breaks.
WITH list_values AS (
    SELECT DISTINCT unnest([
        availability, colors, finishes, keywords, subtypes, supertypes, types
    ]) AS raw
    FROM raw_cards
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
), broken AS (
    SELECT coalesce(list(raw), []) AS lists FROM list_items
    WHERE NOT is_json AND (starts_with(raw, '[') OR starts_with(raw, '"['))
), checked AS (
    SELECT row_id, snapshot_date, list_filter([
        CASE WHEN id IS NULL OR NOT regexp_full_match(id, '[+-]?[0-9]+(\.[0-9]*)?')
            THEN 'bad_id' END,
        CASE WHEN name IS NULL OR regexp_full_match(name, ' *') THEN 'no_name' END,
        CASE WHEN len([v FOR v IN [convertedManaCost, edhrecRank] IF v IS NOT NULL
            AND TRY_CAST(regexp_extract(v, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) IS NULL
        ]) > 0 THEN 'bad_integer' END,
        CASE WHEN list_has_any(
            lists, [availability, colors, finishes, keywords, subtypes, supertypes, types]
        ) THEN 'bad_list' END,
        CASE WHEN contains(concat(
            id, artist, availability, borderColor, colors, convertedManaCost, edhrecRank, finishes,
            flavorText, keywords, layout, manaCost, manaValue, multiverseId, name, number,
            power, rarity, setCode, subtypes, supertypes, text, toughness, type, types
        ), chr(65533)) THEN 'damaged_text' END,
        CASE WHEN id IS NOT NULL AND row_id < max(row_id) OVER (PARTITION BY snapshot_date, id)
            THEN 'superseded' END
    ], lambda reason: reason IS NOT NULL) AS reasons
    FROM raw_cards, broken
)
SELECT row_id, snapshot_date, len(reasons) = 0 AS valid, reasons FROM checked
