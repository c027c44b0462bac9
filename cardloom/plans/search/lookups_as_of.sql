-- Each id lookup with the newest record that had landed by then.
WITH requests AS (SELECT DISTINCT * FROM api_requests)
SELECT request_id, term, row_id, snapshot_date, name, edhrecRank
FROM requests LEFT JOIN raw_cards ON id = term AND landed_at <= requested_at
WHERE route = 'id'
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY snapshot_date DESC, row_id DESC) = 1
