-- The records that came on time, and all records of the last day.
SELECT row_id, snapshot_date, landed_at::DATE > snapshot_date AS late, id, name, setCode
FROM raw_cards
WHERE NOT late OR snapshot_date = (SELECT max(snapshot_date) FROM raw_cards)
