-- Every calendar day of the raw zone, with its paths and the CSV files that arrived.
WITH calendar AS (
    SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE
        AS run_date
    FROM raw_files
)
SELECT run_date,
    year(run_date)::INTEGER AS partition_year, month(run_date)::INTEGER AS partition_month,
    day(run_date)::INTEGER AS partition_day,
    strftime(run_date, 'raw/%Y/%m/%d') AS folder,
    strftime(run_date, 'raw/%Y/%m/%d/cards_%Y-%m-%d.csv') AS expected_file,
    count(file_id) AS files,
    coalesce(sum(octet_length(content)), 0)::BIGINT AS bytes,
    count(*) FILTER (landed_at::DATE > run_date) AS late_files,
    count(file_id) = 0 AS missed
FROM calendar
LEFT JOIN raw_files ON snapshot_date = run_date AND ends_with(file_name, '.csv')
GROUP BY run_date
