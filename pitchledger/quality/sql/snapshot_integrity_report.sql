WITH clubs AS (SELECT snapshot_date, list(id) AS ids FROM team_snapshots GROUP BY ALL),
checks (check_name, snapshot_date, passes) AS (
    SELECT 'player_team', snapshot_date, list_contains(ids, team)
    FROM (SELECT DISTINCT * FROM player_snapshots) LEFT JOIN clubs USING (snapshot_date)
    UNION ALL SELECT 'player_position', snapshot_date, element_type IN (SELECT id FROM element_types)
    FROM (SELECT DISTINCT * FROM player_snapshots)
    UNION ALL SELECT 'fixture_teams', snapshot_date, list_contains(ids, home) AND list_contains(ids, away)
    FROM (SELECT DISTINCT * FROM fixture_snapshots) LEFT JOIN clubs USING (snapshot_date)
    UNION ALL SELECT 'pick_player', snapshot_date, element IN (SELECT id FROM player_snapshots)
    FROM (SELECT DISTINCT * FROM pick_snapshots)
    UNION ALL SELECT 'transfer_players', snapshot_date,
                     element_in IN (SELECT id FROM player_snapshots)
                         AND element_out IN (SELECT id FROM player_snapshots)
    FROM (SELECT DISTINCT * FROM transfer_snapshots)
)
SELECT check_name, snapshot_date, count(*) AS n_checked, count(*) FILTER (passes IS NOT TRUE) AS n_failed
FROM checks GROUP BY ALL
