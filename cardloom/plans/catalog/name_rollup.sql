-- One entry per name over all days.
SELECT name, count(*) AS records, count(DISTINCT id) AS printings,
    count(DISTINCT setCode) AS "sets",
    count(DISTINCT artist) AS artists,
    min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
    list_sort(list_distinct(list(rarity))) AS rarities,
    last(type ORDER BY snapshot_date, row_id) AS type,
    replace(last(text ORDER BY snapshot_date, row_id), chr(10), ' ') AS text
FROM raw_cards
WHERE name IS NOT NULL
GROUP BY name
