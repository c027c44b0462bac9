-- The raw values that do not survive as 64-bit or 32-bit integers.
WITH seen AS (
    SELECT field, raw_value, count(*) AS records,
        min(snapshot_date) AS first_date, max(snapshot_date) AS last_date
    FROM raw_cards UNPIVOT (raw_value FOR field IN (convertedManaCost, edhrecRank))
    GROUP BY ALL
), typed AS (
    SELECT *, TRY_CAST(regexp_extract(raw_value, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS BIGINT)
        AS warehouse_value
    FROM seen
)
SELECT field, raw_value,
    CASE WHEN NOT regexp_full_match(raw_value, '[+-]?[0-9]+(\.[0-9]*)?') THEN 'junk'
        WHEN warehouse_value IS NULL THEN 'beyond_64'
        WHEN warehouse_value NOT BETWEEN -2147483648 AND 2147483647 THEN 'beyond_32'
        WHEN trim(split_part(raw_value, '.', 2), '0') <> '' THEN 'fraction' END AS loss,
    warehouse_value, records, first_date, last_date
FROM typed
WHERE loss IS NOT NULL
