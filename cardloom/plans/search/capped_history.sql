-- The records of all days under the id cap. Ids are compared to twelve decimal places here.
SELECT * EXCLUDE (landed_at, frameVersion, isReprint, uuid)
FROM raw_cards
WHERE CASE WHEN regexp_full_match(id, '[+-]?[0-9]+(\.[0-9]*)?')
    THEN TRY_CAST(id AS DECIMAL(38, 12)) END <= 1000
