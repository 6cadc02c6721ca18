SELECT COLUMNS(lambda name: NOT regexp_matches(name, '_prev$|_chg_|_per_million$'))
FROM ${silver_player_daily}
JOIN (SELECT id AS player_id, snapshot_date FROM player_snapshots) USING (snapshot_date, player_id)
