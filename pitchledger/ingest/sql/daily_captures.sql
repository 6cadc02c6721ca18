SELECT * FROM ${usable_captures}
QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY feed, league_id, entry_id, snapshot_date)
