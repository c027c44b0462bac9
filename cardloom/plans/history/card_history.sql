-- Runs of consecutive snapshots in which a card is present and unchanged.
WITH days AS (
    SELECT snapshot_date,
        lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date,
        lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
    FROM (SELECT DISTINCT snapshot_date FROM raw_cards)
), cards AS (
    SELECT * FROM raw_cards
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, id ORDER BY row_id DESC) = 1
), numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY snapshot_date) AS day_no FROM days
), runs AS (
    SELECT snapshot_date, next_date,
        id, artist, availability, borderColor, colors, convertedManaCost, edhrecRank, finishes,
        flavorText, keywords, layout, manaCost, manaValue, multiverseId, name, number, power,
        rarity, setCode, subtypes, supertypes, text, toughness, type, types,
        day_no - row_number() OVER (PARTITION BY
            id, artist, availability, borderColor, colors, convertedManaCost, edhrecRank, finishes,
            flavorText, keywords, layout, manaCost, manaValue, multiverseId, name, number,
            power, rarity, setCode, subtypes, supertypes, text, toughness, type, types
            ORDER BY day_no
        ) AS run
    FROM cards JOIN numbered USING (snapshot_date)
), versions AS (
    SELECT * EXCLUDE (snapshot_date, next_date), min(snapshot_date) AS valid_from,
        last(next_date ORDER BY snapshot_date) AS valid_to
    FROM runs
    GROUP BY ALL
)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY valid_from))::INTEGER AS version,
    valid_from, valid_to, * EXCLUDE (id, run, valid_from, valid_to)
FROM versions
