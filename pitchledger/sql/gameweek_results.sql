SELECT *, event AS gameweek, coalesce(points, 0) - coalesce(event_transfers_cost, 0) AS net_points
FROM history_snapshots QUALIFY row_number() OVER (PARTITION BY entry_id, event ORDER BY snapshot_date DESC) = 1
