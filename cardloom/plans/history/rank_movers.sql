-- The twenty greatest rises and falls in rank on each day.
WITH days AS (
    SELECT snapshot_date,
        lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date,
        lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
    FROM (SELECT DISTINCT snapshot_date FROM raw_cards)
), ranks AS (
    SELECT snapshot_date, name,
        min(CASE WHEN regexp_full_match(edhrecRank, '[0-9]{1,9}') THEN edhrecRank::INTEGER END)
            AS rank
    FROM raw_cards
    GROUP BY ALL
), moves AS (
    SELECT days.snapshot_date, today.name, earlier.rank AS previous_rank,
        today.rank AS current_rank,
        earlier.rank - today.rank AS gain, CASE WHEN gain > 0 THEN 'up' ELSE 'down' END AS direction
    FROM days JOIN ranks today USING (snapshot_date)
    JOIN ranks earlier ON earlier.name = today.name AND earlier.snapshot_date = previous_date
    WHERE gain <> 0
)
SELECT snapshot_date, direction,
    (row_number() OVER (
        PARTITION BY snapshot_date, direction ORDER BY abs(gain) DESC, name
    ))::INTEGER
        AS position,
    name, previous_rank, current_rank, gain
FROM moves
QUALIFY position <= 20
