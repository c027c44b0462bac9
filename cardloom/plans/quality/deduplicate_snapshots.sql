-- The last record per day and id, with the number of its copies and whether they differ.
WITH cards AS (
    SELECT row_id, snapshot_date, CASE WHEN id IS NULL THEN row_id END AS alone,
        id, artist, availability, borderColor, colors, convertedManaCost, edhrecRank, finishes,
        flavorText, keywords, layout, manaCost, manaValue, multiverseId, name, number, power,
        rarity, setCode, subtypes, supertypes, text, toughness, type, types
    FROM raw_cards
), variants AS (
    SELECT * EXCLUDE (row_id), max(row_id) AS row_id, count(*) AS n FROM cards GROUP BY ALL
)
SELECT row_id, snapshot_date, (sum(n) OVER card)::BIGINT AS copies,
    count(*) OVER card > 1 AS conflicting, * EXCLUDE (row_id, snapshot_date, alone, n)
FROM variants
WINDOW card AS (PARTITION BY snapshot_date, id, alone)
QUALIFY row_id = max(row_id) OVER card
