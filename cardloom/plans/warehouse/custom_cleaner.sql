-- Composed accents and squeezed white space, with the number of columns that changed.
WITH raw AS (SELECT row_id, name, artist, flavorText, text FROM raw_cards),
tidy AS (
    SELECT row_id, nullif(regexp_replace(
        regexp_replace(nfc_normalize(COLUMNS(* EXCLUDE (row_id))), '[ \t\r\n]+', ' ', 'g'),
        '^ | $', '', 'g'
    ), '')
    FROM raw
)
SELECT tidy.*,
    (tidy.name IS DISTINCT FROM raw.name)::INTEGER
        + (tidy.artist IS DISTINCT FROM raw.artist)::INTEGER
        + (tidy.flavorText IS DISTINCT FROM raw.flavorText)::INTEGER
        + (tidy.text IS DISTINCT FROM raw.text)::INTEGER AS changed
FROM tidy JOIN raw USING (row_id)
