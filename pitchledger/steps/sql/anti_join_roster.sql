SELECT id, snapshot_date, web_name FROM player_snapshots ANTI JOIN roster USING (web_name)
