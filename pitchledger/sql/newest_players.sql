SELECT * FROM ${player_days} WHERE snapshot_date = (SELECT max(snapshot_date) FROM player_snapshots)
