-- Every record once, in the partition of its own day.
SELECT row_id, id, name, setCode,
    year(snapshot_date)::INTEGER AS partition_year,
    month(snapshot_date)::INTEGER AS partition_month,
    day(snapshot_date)::INTEGER AS partition_day
FROM raw_cards
