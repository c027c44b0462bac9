-- Everything survives # text but a value that spells the null marker.
SELECT row_id, nullif(COLUMNS(* EXCLUDE (
    row_id, snapshot_date, landed_at, frameVersion, isReprint, uuid
)), '\N')
FROM raw_cards
