-- The latest lines of files with the right header, bound by position and typed.
WITH lines AS (
    SELECT * FROM warehouse_lines
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM warehouse_lines)
), accepted AS (
    SELECT export_id FROM lines
    WHERE line_no = 1 AND line = 'id#artist#availability#borderColor#colors#convertedManaCost#'
        || 'edhrecRank#finishes#flavorText#keywords#layout#manaCost#manaValue#multiverseId#name#'
        || 'number#power#rarity#setCode#subtypes#supertypes#text#toughness#type#types'
), cut AS (
    SELECT snapshot_date, [
        nullif(CASE WHEN starts_with(field, '"')
            THEN replace(field[2:-2], '""', '"') ELSE field END,
            '\N')
        FOR field IN regexp_extract_all(line || '#', '("(?:[^"]|"")*"|[^#]*)#', 1)
    ] AS f
    FROM lines SEMI JOIN accepted USING (export_id)
    WHERE line_no > 1 AND line <> ''
), records AS (
    SELECT snapshot_date,
        f[1] AS id, f[2] AS artist, f[3] AS availability, f[4] AS borderColor, f[5] AS colors,
        f[6] AS convertedManaCost, f[7] AS edhrecRank, f[8] AS finishes, f[9] AS flavorText,
        f[10] AS keywords, f[11] AS layout, f[12] AS manaCost, f[13] AS manaValue,
        f[14] AS multiverseId, f[15] AS name, f[16] AS number, f[17] AS power,
        f[18] AS rarity, f[19] AS setCode, f[20] AS subtypes, f[21] AS supertypes,
        f[22] AS text, f[23] AS toughness, f[24] AS type, f[25] AS types
    FROM cut
), list_values AS (
    SELECT DISTINCT unnest([
        availability, colors, finishes, keywords, subtypes, supertypes, types
    ]) AS raw
    FROM records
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
    (SELECT items FROM list_items WHERE raw = availability) AS availability,
    borderColor,
    (SELECT items FROM list_items WHERE raw = colors) AS colors,
    TRY_CAST(regexp_extract(convertedManaCost, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS BIGINT)
        AS convertedManaCost,
    TRY_CAST(regexp_extract(edhrecRank, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS BIGINT)
        AS edhrecRank,
    (SELECT items FROM list_items WHERE raw = finishes) AS finishes,
    flavorText,
    (SELECT items FROM list_items WHERE raw = keywords) AS keywords,
    layout, manaCost, manaValue, multiverseId, name, number, power, rarity, setCode,
    (SELECT items FROM list_items WHERE raw = subtypes) AS subtypes,
    (SELECT items FROM list_items WHERE raw = supertypes) AS supertypes,
    text, toughness, type,
    (SELECT items FROM list_items WHERE raw = types) AS types,
    year(snapshot_date)::INTEGER AS partition_year,
    month(snapshot_date)::INTEGER AS partition_month,
    day(snapshot_date)::INTEGER AS partition_day
FROM records
