-- The lines of all files that have a header, bound by that header and typed.
WITH cut AS (
    SELECT *, [
        nullif(CASE WHEN starts_with(field, '"')
            THEN replace(field[2:-2], '""', '"') ELSE field END,
            '\N')
        FOR field IN regexp_extract_all(line || '#', '("(?:[^"]|"")*"|[^#]*)#', 1)
    ] AS f
    FROM warehouse_lines
), headers AS (
    SELECT export_id, snapshot_date, f AS header FROM cut WHERE line_no = 1
), records AS (
    SELECT snapshot_date,
        f[list_position(header, 'id')] AS id,
        f[list_position(header, 'artist')] AS artist,
        f[list_position(header, 'availability')] AS availability,
        f[list_position(header, 'borderColor')] AS borderColor,
        f[list_position(header, 'colors')] AS colors,
        f[list_position(header, 'convertedManaCost')] AS convertedManaCost,
        f[list_position(header, 'edhrecRank')] AS edhrecRank,
        f[list_position(header, 'finishes')] AS finishes,
        f[list_position(header, 'flavorText')] AS flavorText,
        f[list_position(header, 'keywords')] AS keywords,
        f[list_position(header, 'layout')] AS layout,
        f[list_position(header, 'manaCost')] AS manaCost,
        f[list_position(header, 'manaValue')] AS manaValue,
        f[list_position(header, 'multiverseId')] AS multiverseId,
        f[list_position(header, 'name')] AS name,
        f[list_position(header, 'number')] AS number,
        f[list_position(header, 'power')] AS power,
        f[list_position(header, 'rarity')] AS rarity,
        f[list_position(header, 'setCode')] AS setCode,
        f[list_position(header, 'subtypes')] AS subtypes,
        f[list_position(header, 'supertypes')] AS supertypes,
        f[list_position(header, 'text')] AS text,
        f[list_position(header, 'toughness')] AS toughness,
        f[list_position(header, 'type')] AS type,
        f[list_position(header, 'types')] AS types
    FROM cut JOIN headers USING (export_id, snapshot_date)
    WHERE line_no > 1 AND line <> ''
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
