-- uses: rejected_responses
SELECT * FROM market_snapshots
ANTI JOIN rejected_responses ON source = 'market_snapshots' AND source_id = snapshot_id
