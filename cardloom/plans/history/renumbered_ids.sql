-- Each id that a printing lacks on its last day, against the least id that it has then.
WITH seen AS (
    SELECT *, max(snapshot_date) OVER (PARTITION BY setCode, number, name) AS seen_until
    FROM raw_cards
    WHERE id IS NOT NULL
),
present AS (
    SELECT setCode, number, name, seen_until,
        min(id) AS current_id, count(DISTINCT id) > 1 AS ambiguous
    FROM seen
    WHERE snapshot_date = seen_until
    GROUP BY ALL
)
SELECT setCode, number, name, id AS old_id, max(snapshot_date) AS last_date,
    current_id, seen_until, ambiguous,
    id IN (
        SELECT id FROM seen WHERE snapshot_date = (SELECT max(snapshot_date) FROM raw_cards)
    ) AS reused
FROM seen
JOIN present USING (setCode, number, name, seen_until)
GROUP BY setCode, number, name, id, current_id, seen_until, ambiguous
HAVING last_date < seen_until
