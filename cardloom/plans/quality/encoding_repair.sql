-- Each damaged value with the latest sound value of its card that fits it.
WITH cells AS (
    SELECT row_id, id, field, value, contains(value, chr(65533)) AS is_damaged
    FROM raw_cards UNPIVOT (value FOR field IN (name, artist, flavorText, text, type))
), damaged AS (
    SELECT *, '(?s)' || replace(regexp_escape(value), regexp_escape(chr(65533)), '.') AS pattern
    FROM cells
    WHERE is_damaged
)
SELECT damaged.row_id, damaged.field, damaged.value AS damaged,
    arg_max(donor.value, donor.row_id) AS repaired, max(donor.row_id) AS donor_row_id
FROM damaged
LEFT JOIN (FROM cells WHERE NOT is_damaged) donor
    ON donor.id = damaged.id AND donor.field = damaged.field
    AND regexp_full_match(donor.value, pattern)
GROUP BY ALL
