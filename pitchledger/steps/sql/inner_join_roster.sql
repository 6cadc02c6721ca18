SELECT role, id, snapshot_date, web_name FROM player_snapshots JOIN roster USING (web_name)
