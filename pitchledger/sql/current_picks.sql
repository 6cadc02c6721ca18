SELECT DISTINCT *, event AS gameweek, element AS player_id
FROM pick_snapshots QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY entry_id)
