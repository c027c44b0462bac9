-- The ten best-ranked names under each prefix of up to five characters.
WITH prefixes AS (
    SELECT name, min(edhrecRank) AS best_rank,
        unnest([left(lower(name), n) FOR n IN range(1, 6) IF n <= length(lower(name))]) AS prefix
    FROM served_cards
    GROUP BY name
)
SELECT prefix,
    (row_number() OVER (PARTITION BY prefix ORDER BY best_rank NULLS LAST, name))::INTEGER
        AS position,
    name, best_rank, count(*) OVER (PARTITION BY prefix) AS matches
FROM prefixes
QUALIFY position <= 10
