-- Null prose is the word None, and lists are cut at U+0002 only.
WITH lists AS (
    SELECT row_id, availability, colors, finishes, keywords, subtypes, supertypes, types
    FROM raw_cards
),
repaired AS (
    SELECT row_id,
        CASE WHEN starts_with(COLUMNS(* EXCLUDE (row_id)), '"[\"')
                AND ends_with(COLUMNS(* EXCLUDE (row_id)), '\"]"')
            THEN replace(COLUMNS(* EXCLUDE (row_id)), '\', '')
            ELSE COLUMNS(* EXCLUDE (row_id)) END
    FROM lists
), cut AS (
    SELECT row_id, string_split(nullif(COLUMNS(* EXCLUDE (row_id)), ''), chr(2)) FROM repaired
)
SELECT row_id,
    replace(coalesce(flavorText, 'None'), chr(10), ' ') AS flavorText,
    replace(coalesce(text, 'None'), chr(10), ' ') AS text,
    cut.* EXCLUDE (row_id)
FROM raw_cards JOIN cut USING (row_id)
