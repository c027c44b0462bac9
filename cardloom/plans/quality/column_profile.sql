-- Gaps, variety, length, hazards and the top value of each card field on each day.
WITH cells AS (
    SELECT snapshot_date, field, value
    FROM raw_cards UNPIVOT INCLUDE NULLS (value FOR field IN (
        id, artist, availability, borderColor, colors, convertedManaCost, edhrecRank, finishes,
        flavorText, keywords, layout, manaCost, manaValue, multiverseId, name, number, power,
        rarity, setCode, subtypes, supertypes, text, toughness, type, types
    ))
), top AS (
    SELECT DISTINCT ON (snapshot_date, field) snapshot_date, field, value, count(*) AS n
    FROM cells
    WHERE value IS NOT NULL
    GROUP BY ALL
    ORDER BY n DESC, value
)
SELECT snapshot_date, field, count(*) AS records, count(*) - count(cells.value) AS "nulls",
    count(*) FILTER (cells.value = '') AS empties, count(DISTINCT cells.value) AS distinct_values,
    max(length(cells.value))::INTEGER AS max_chars,
    count(*) FILTER (regexp_matches(cells.value, '[#"\n\r]')) AS hazards,
    min(top.value) AS top_value, coalesce(min(top.n), 0) AS top_count
FROM cells LEFT JOIN top USING (snapshot_date, field)
GROUP BY snapshot_date, field
