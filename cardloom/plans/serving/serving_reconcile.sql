-- Each id of the latest snapshot or the serving table, and how the two agree on it.
WITH source AS (
    SELECT * REPLACE (
        replace(text, chr(10), ' ') AS text, replace(flavorText, chr(10), ' ') AS flavorText
    )
    FROM raw_cards
    WHERE id IS NOT NULL AND snapshot_date = (SELECT max(snapshot_date) FROM raw_cards)
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, id ORDER BY row_id DESC) = 1
), served AS (
    SELECT DISTINCT ON (id) *, count(*) OVER (PARTITION BY id) AS copies
    FROM served_cards
    WHERE id IS NOT NULL
), paired AS (
    SELECT id, coalesce(copies, 0) AS served_rows, source.row_id,
        list_filter([
            CASE WHEN source.artist IS DISTINCT FROM served.artist THEN 'artist' END,
            CASE WHEN source.flavorText IS DISTINCT FROM served.flavorText THEN 'flavorText' END,
            CASE WHEN source.name IS DISTINCT FROM served.name THEN 'name' END,
            CASE WHEN source.rarity IS DISTINCT FROM served.rarity THEN 'rarity' END,
            CASE WHEN source.setCode IS DISTINCT FROM served.setCode THEN 'setCode' END,
            CASE WHEN source.text IS DISTINCT FROM served.text THEN 'text' END
        ], lambda field: field IS NOT NULL) AS differing
    FROM source FULL JOIN served USING (id)
)
SELECT id, served_rows,
    CASE WHEN served_rows = 0 THEN 'missing' WHEN row_id IS NULL THEN 'orphan'
        WHEN served_rows > 1 THEN 'repeated' WHEN len(differing) > 0 THEN 'stale'
        ELSE 'ok' END AS status,
    CASE WHEN status = 'stale' THEN differing ELSE [] END AS stale_fields
FROM paired
