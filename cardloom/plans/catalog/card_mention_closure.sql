-- The names that each name leads to through mentions, by breadth-first search.
WITH RECURSIVE mentions AS (
    SELECT DISTINCT name, target
    FROM (SELECT name, unnest(regexp_extract_all(text, 'named "([^"]+)"', 1)) AS target
        FROM served_cards)
    WHERE name IS NOT NULL AND target IN (SELECT name FROM served_cards)
), paths(name, related_name, hops) USING KEY (name, related_name) AS (
    SELECT name, target, 1 FROM mentions
    UNION ALL
    SELECT DISTINCT paths.name, target, paths.hops + 1
    FROM paths JOIN mentions ON mentions.name = paths.related_name
    ANTI JOIN recurring.paths known ON known.name = paths.name AND known.related_name = target
)
SELECT * FROM paths WHERE name <> related_name
