-- Landed records come back as they were, except that CSV has no empty text.
SELECT row_id, snapshot_date, nullif(COLUMNS(* EXCLUDE (row_id, snapshot_date, landed_at)), '')
FROM raw_cards
