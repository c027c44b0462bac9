-- The records and names that carry each list item on each day.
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
), carried AS (
    SELECT row_id, snapshot_date, name, field, unnest(items) AS item
    FROM raw_cards UNPIVOT (raw FOR field IN (
        availability, colors, finishes, keywords, subtypes, supertypes, types
    )) JOIN list_items USING (raw)
), totals AS (
    SELECT snapshot_date, count(*) AS total FROM raw_cards GROUP BY ALL
)
SELECT snapshot_date, field, item, count(DISTINCT row_id) AS records, count(DISTINCT name) AS names,
    records / min(total) AS share
FROM carried JOIN totals USING (snapshot_date)
GROUP BY snapshot_date, field, item
