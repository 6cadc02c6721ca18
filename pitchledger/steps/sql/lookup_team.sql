SELECT p.id, p.snapshot_date, team, name AS team_name, short_name AS team_short
FROM player_snapshots p
LEFT JOIN (SELECT DISTINCT * FROM team_snapshots) t ON t.id = team AND t.snapshot_date = p.snapshot_date
