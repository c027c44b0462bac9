-- Each artist's body of work, main set and three best-ranked names.
WITH main_sets AS (
    SELECT artist, first(setCode ORDER BY n DESC, setCode) AS main_set
    FROM (SELECT artist, setCode, count(*) AS n FROM served_cards GROUP BY ALL)
    WHERE setCode IS NOT NULL
    GROUP BY artist
), best AS (
    SELECT artist, list(name ORDER BY rank, name)[1:3] AS best_names
    FROM (SELECT artist, name, min(edhrecRank) AS rank FROM served_cards GROUP BY ALL)
    WHERE name IS NOT NULL AND rank IS NOT NULL
    GROUP BY artist
), totals AS (
    SELECT artist, count(*) AS cards, count(DISTINCT name) AS names,
        count(DISTINCT setCode) AS "sets"
    FROM served_cards
    WHERE artist IS NOT NULL
    GROUP BY artist
)
SELECT totals.*, main_set, coalesce(best_names, []) AS best_names
FROM totals LEFT JOIN main_sets USING (artist) LEFT JOIN best USING (artist)
