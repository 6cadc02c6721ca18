SELECT id, snapshot_date, finished, score.home AS score_home, score.away AS score_away,
       CAST(to_json(stats) AS VARCHAR) AS stats
FROM fixture_snapshots
