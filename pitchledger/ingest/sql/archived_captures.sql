SELECT * FROM ${checked_captures} WHERE feed = 'bootstrap' AND document IS NOT NULL
QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY league_id, snapshot_date)
