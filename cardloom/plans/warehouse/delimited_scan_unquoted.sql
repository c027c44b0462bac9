-- Lines cut at every #, inside quotes too.
WITH cut AS (
    SELECT export_id, line_no, [nullif(piece, '\N') FOR piece IN string_split(line, '#')] AS f
    FROM warehouse_lines
    WHERE line_no > 1 AND line <> ''
)
SELECT export_id, line_no, len(f)::INTEGER AS pieces, len(f) <> 25 AS shifted,
    f[1] AS id, f[2] AS artist, f[3] AS availability, f[4] AS borderColor, f[5] AS colors,
    f[6] AS convertedManaCost, f[7] AS edhrecRank, f[8] AS finishes, f[9] AS flavorText,
    f[10] AS keywords, f[11] AS layout, f[12] AS manaCost, f[13] AS manaValue,
    f[14] AS multiverseId, f[15] AS name, f[16] AS number, f[17] AS power, f[18] AS rarity,
    f[19] AS setCode, f[20] AS subtypes, f[21] AS supertypes, f[22] AS text,
    f[23] AS toughness, f[24] AS type, f[25] AS types
FROM cut
