-- The integer and list values of all runs that their types cannot hold as they are.
WITH cut AS (
    SELECT *, [
        nullif(CASE WHEN starts_with(field, '"')
            THEN replace(field[2:-2], '""', '"') ELSE field END,
            '\N')
        FOR field IN regexp_extract_all(line || '#', '("(?:[^"]|"")*"|[^#]*)#', 1)
    ] AS f
    FROM warehouse_lines
), headers AS (
    SELECT export_id, snapshot_date, f AS header FROM cut WHERE line_no = 1
), cells AS (
    SELECT snapshot_date, f[list_position(header, 'id')] AS id,
        unnest(['convertedManaCost', 'edhrecRank', 'availability', 'colors', 'finishes',
            'keywords', 'subtypes', 'supertypes', 'types']) AS field, f, header
    FROM cut JOIN headers USING (export_id, snapshot_date)
    WHERE line_no > 1 AND line <> ''
), parsed AS (
    SELECT snapshot_date, id, field, f[list_position(header, field)] AS raw,
        TRY_CAST(regexp_extract(raw, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS BIGINT) AS whole,
        CASE WHEN starts_with(raw, '"[\"') AND ends_with(raw, '\"]"')
            THEN replace(raw, '\', '') ELSE raw END AS plain,
        regexp_full_match(regexp_replace(plain, '(?s)^"(.*)"$', '\1'),
            replace('\s*\[\s*(~\s*(,\s*~\s*)*)?\]\s*', '~',
                '"([^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"')) AS is_json
    FROM cells
)
SELECT id, field, raw AS stored_value,
    CASE WHEN field NOT IN ('convertedManaCost', 'edhrecRank')
            THEN CASE WHEN regexp_matches(raw, '^"?\[') AND NOT is_json THEN 'broken_list' END
        WHEN NOT regexp_full_match(raw, '[+-]?[0-9]+(\.[0-9]*)?') THEN 'junk'
        WHEN whole IS NULL THEN 'beyond_64'
        WHEN whole NOT BETWEEN -2147483648 AND 2147483647 THEN 'beyond_32'
        WHEN trim(split_part(raw, '.', 2), '0') <> '' THEN 'fraction' END AS loss,
    year(snapshot_date)::INTEGER AS partition_year,
    month(snapshot_date)::INTEGER AS partition_month,
    day(snapshot_date)::INTEGER AS partition_day
FROM parsed
WHERE raw IS NOT NULL AND loss IS NOT NULL
