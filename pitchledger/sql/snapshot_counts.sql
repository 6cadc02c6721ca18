-- Rows and distinct rows per snapshot table and day, with the bronze table that each table fills.
SELECT 'player_snapshots' AS source, 'bronze_player_daily' AS bronze, snapshot_date, count(*) AS n,
       count(DISTINCT t) AS n_distinct
FROM player_snapshots t GROUP BY snapshot_date
UNION ALL SELECT 'team_snapshots', 'bronze_teams_daily', snapshot_date, count(*), count(DISTINCT t)
FROM team_snapshots t GROUP BY snapshot_date
UNION ALL SELECT 'gameweek_snapshots', 'bronze_events_daily', snapshot_date, count(*), count(DISTINCT t)
FROM gameweek_snapshots t GROUP BY snapshot_date
UNION ALL SELECT 'fixture_snapshots', 'bronze_fixtures', snapshot_date, count(*), count(DISTINCT t)
FROM fixture_snapshots t GROUP BY snapshot_date
UNION ALL SELECT 'entry_snapshots', 'bronze_my_entry', snapshot_date, count(*), count(DISTINCT t)
FROM entry_snapshots t GROUP BY snapshot_date
UNION ALL SELECT 'history_snapshots', 'bronze_my_gw_history', snapshot_date, count(*), count(DISTINCT t)
FROM history_snapshots t GROUP BY snapshot_date
UNION ALL SELECT 'pick_snapshots', 'bronze_my_picks', snapshot_date, count(*), count(DISTINCT t)
FROM pick_snapshots t GROUP BY snapshot_date
UNION ALL SELECT 'transfer_snapshots', 'bronze_my_transfers', snapshot_date, count(*), count(DISTINCT t)
FROM transfer_snapshots t GROUP BY snapshot_date
