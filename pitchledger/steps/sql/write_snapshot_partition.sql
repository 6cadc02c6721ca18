SELECT league_id, snapshot_date, snapshot_ts, id, name, short_name, strength FROM team_snapshots
