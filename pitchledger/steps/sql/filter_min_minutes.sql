SELECT id, snapshot_date, minutes FROM player_snapshots WHERE minutes >= 180
