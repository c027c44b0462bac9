-- Each id with the least id that shared multiverse ids lead to.
WITH RECURSIVE tagged AS (
    SELECT DISTINCT id, multiverseId FROM raw_cards WHERE id <> ''
), links AS (
    SELECT DISTINCT a.id, b.id AS other
    FROM tagged a JOIN tagged b USING (multiverseId)
    WHERE regexp_full_match(multiverseId, '[0-9]+')
), reached(id, member) AS (
    SELECT DISTINCT id, id FROM tagged
    UNION
    SELECT reached.id, other FROM reached JOIN links ON links.id = member
)
SELECT id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY id
