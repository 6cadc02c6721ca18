SELECT * FROM history_snapshots
