-- Each name and artist under each of its three-character pieces.
WITH stored AS (
    SELECT field, value, lower(value) AS lowered, count(*) AS cards
    FROM served_cards UNPIVOT (value FOR field IN (name, artist))
    GROUP BY field, value
), postings AS (
    SELECT DISTINCT field, substring(lowered, start, 3) AS gram, value, cards
    FROM (SELECT *, unnest(generate_series(1, greatest(length(lowered) - 2, 1))) AS start
        FROM stored)
)
SELECT *, count(*) OVER (PARTITION BY field, gram) AS gram_values FROM postings
