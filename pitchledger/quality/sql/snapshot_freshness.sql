SELECT as_of, n_snapshots, oldest, newest, coalesce(newest >= as_of - 1, false) AS is_fresh
FROM (VALUES (DATE '2025-09-18'), (DATE '2025-09-19')) AS days (as_of),
     (SELECT count(DISTINCT snapshot_date) AS n_snapshots, min(snapshot_date) AS oldest, max(snapshot_date) AS newest
      FROM player_snapshots)
