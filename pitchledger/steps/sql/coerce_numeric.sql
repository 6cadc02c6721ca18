SELECT COLUMNS(
    '^id$|_date$|^(selected_by|form|points_per|value_|ep_|expected_|influence|creativity|threat|ict_)|_per_90$')
FROM (SELECT id, snapshot_date FROM player_snapshots) JOIN ${player_days} USING (id, snapshot_date)
