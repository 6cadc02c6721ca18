SELECT id, snapshot_date, gameweek AS current_gw FROM player_snapshots LEFT JOIN ${gameweek_days} USING (snapshot_date)
