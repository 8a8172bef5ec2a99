-- uses: rejected_responses
SELECT
    feed_id,
    coalesce(last(reason ORDER BY s.fetched_at, snapshot_id), 'ok') AS status,
    max(s.fetched_at) AS polled_at,
    max(s.fetched_at) FILTER (reason IS NULL) AS updated_at,
    count(*) AS polls,
    count(reason) AS failed_polls
FROM market_snapshots s
LEFT JOIN rejected_responses ON source = 'market_snapshots' AND source_id = snapshot_id
GROUP BY feed_id
