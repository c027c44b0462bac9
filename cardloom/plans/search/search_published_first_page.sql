-- The first hundred published cards of the latest day whose name contains 'ring'.
WITH hits AS (
    SELECT *,
        CASE WHEN regexp_full_match(id, '[+-]?[0-9]+(\.[0-9]*)?')
            THEN TRY_CAST(id AS DECIMAL(38, 12)) END
            AS id_value
    FROM raw_cards
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM raw_cards)
        AND id_value <= 1000 AND contains(lower(name), 'ring')
), list_values AS (
    SELECT DISTINCT unnest([
        availability, colors, finishes, keywords, subtypes, supertypes, types
    ]) AS raw
    FROM hits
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
SELECT (row_number() OVER (ORDER BY id_value, id, row_id))::INTEGER AS position,
    row_id, id, name, artist, replace(text, chr(10), ' ') AS text, items AS colors,
    TRY_CAST(regexp_extract(convertedManaCost, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER)
        AS convertedManaCost
FROM hits LEFT JOIN list_items ON raw = hits.colors
QUALIFY position <= 100
