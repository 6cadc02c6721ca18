SELECT feed, league_id, entry_id, snapshot_ts, CAST(timezone('UTC', snapshot_ts) AS DATE) AS snapshot_date
FROM feed_payloads
