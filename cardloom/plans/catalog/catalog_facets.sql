-- Counts for every subset of set, rarity and mana cost.
SELECT grouping(setCode, rarity, convertedManaCost)::INTEGER AS level,
    setCode, rarity, convertedManaCost,
    count(*) AS cards, count(DISTINCT name) AS names, avg(edhrecRank) AS mean_rank
FROM served_cards
GROUP BY CUBE (setCode, rarity, convertedManaCost)
HAVING count(*) > 0
