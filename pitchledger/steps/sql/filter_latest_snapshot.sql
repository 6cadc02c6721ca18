SELECT id, snapshot_date, web_name FROM player_snapshots QUALIFY rank() OVER (ORDER BY snapshot_date DESC) = 1
