-- How many of the previous snapshot's ids each day keeps.
WITH days AS (
    SELECT snapshot_date,
        lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date,
        lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
    FROM (SELECT DISTINCT snapshot_date FROM raw_cards)
), sizes AS (
    SELECT snapshot_date, count(*) AS records, count(DISTINCT id) AS ids FROM raw_cards GROUP BY ALL
), present AS (
    SELECT DISTINCT snapshot_date, id FROM raw_cards
), kept AS (
    SELECT days.snapshot_date, count(*) AS ids
    FROM days JOIN present a USING (snapshot_date)
    JOIN present b ON b.id = a.id AND b.snapshot_date = previous_date
    GROUP BY ALL
)
SELECT snapshot_date, today.records, today.ids, previous_date,
    CASE WHEN previous_date IS NOT NULL THEN coalesce(kept.ids, 0) END AS kept_ids,
    kept_ids / nullif(earlier.ids, 0) AS kept_share,
    today.ids > 0 AND coalesce(kept_share >= 0.9, true) AS passed
FROM days
JOIN sizes today USING (snapshot_date)
LEFT JOIN kept USING (snapshot_date)
LEFT JOIN (SELECT snapshot_date AS previous_date, ids FROM sizes) earlier USING (previous_date)
