-- Each snapshot against the one before it.
WITH days AS (
    SELECT snapshot_date,
        lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date,
        lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
    FROM (SELECT DISTINCT snapshot_date FROM raw_cards)
), cards AS (
    SELECT * FROM raw_cards
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, id ORDER BY row_id DESC) = 1
), moved AS (
    SELECT cards.* REPLACE (next_date AS snapshot_date)
    FROM cards JOIN days USING (snapshot_date)
), paired AS (
    SELECT snapshot_date, id, cards.row_id AS today, moved.row_id AS before,
        list_filter([
            CASE WHEN cards.artist IS DISTINCT FROM moved.artist THEN 'artist' END,
            CASE WHEN cards.availability IS DISTINCT FROM moved.availability
                THEN 'availability' END,
            CASE WHEN cards.borderColor IS DISTINCT FROM moved.borderColor THEN 'borderColor' END,
            CASE WHEN cards.colors IS DISTINCT FROM moved.colors THEN 'colors' END,
            CASE WHEN cards.convertedManaCost IS DISTINCT FROM moved.convertedManaCost
                THEN 'convertedManaCost' END,
            CASE WHEN cards.edhrecRank IS DISTINCT FROM moved.edhrecRank THEN 'edhrecRank' END,
            CASE WHEN cards.finishes IS DISTINCT FROM moved.finishes THEN 'finishes' END,
            CASE WHEN cards.flavorText IS DISTINCT FROM moved.flavorText THEN 'flavorText' END,
            CASE WHEN cards.keywords IS DISTINCT FROM moved.keywords THEN 'keywords' END,
            CASE WHEN cards.layout IS DISTINCT FROM moved.layout THEN 'layout' END,
            CASE WHEN cards.manaCost IS DISTINCT FROM moved.manaCost THEN 'manaCost' END,
            CASE WHEN cards.manaValue IS DISTINCT FROM moved.manaValue THEN 'manaValue' END,
            CASE WHEN cards.multiverseId IS DISTINCT FROM moved.multiverseId
                THEN 'multiverseId' END,
            CASE WHEN cards.name IS DISTINCT FROM moved.name THEN 'name' END,
            CASE WHEN cards.number IS DISTINCT FROM moved.number THEN 'number' END,
            CASE WHEN cards.power IS DISTINCT FROM moved.power THEN 'power' END,
            CASE WHEN cards.rarity IS DISTINCT FROM moved.rarity THEN 'rarity' END,
            CASE WHEN cards.setCode IS DISTINCT FROM moved.setCode THEN 'setCode' END,
            CASE WHEN cards.subtypes IS DISTINCT FROM moved.subtypes THEN 'subtypes' END,
            CASE WHEN cards.supertypes IS DISTINCT FROM moved.supertypes THEN 'supertypes' END,
            CASE WHEN cards.text IS DISTINCT FROM moved.text THEN 'text' END,
            CASE WHEN cards.toughness IS DISTINCT FROM moved.toughness THEN 'toughness' END,
            CASE WHEN cards.type IS DISTINCT FROM moved.type THEN 'type' END,
            CASE WHEN cards.types IS DISTINCT FROM moved.types THEN 'types' END
        ], lambda field: field IS NOT NULL) AS differing
    FROM cards FULL JOIN moved USING (snapshot_date, id)
)
SELECT snapshot_date, id, previous_date,
    CASE WHEN before IS NULL THEN 'added' WHEN today IS NULL THEN 'removed' ELSE 'changed' END
        AS change,
    CASE WHEN change = 'changed' THEN differing ELSE [] END AS changed_fields
FROM paired JOIN days USING (snapshot_date)
WHERE previous_date IS NOT NULL AND (change <> 'changed' OR len(differing) > 0)
