WITH states AS (
    SELECT id, snapshot_ts, total_points, ownership_pct FROM ${player_days}
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY id, snapshot_ts)
), swaps AS (SELECT *, transferred_at + INTERVAL 336 HOUR AS period_end FROM ${current_swaps})
SELECT entry_id, transferred_at, element_in, element_out, a.ownership_pct AS ownership_in,
       b.total_points - a.total_points AS points_in, d.total_points - c.total_points AS points_out,
       points_in - points_out AS gain,
       coalesce((SELECT max(snapshot_ts) FROM states) >= period_end, false) AS is_complete
FROM swaps
ASOF LEFT JOIN states a ON a.id = element_in AND transferred_at >= a.snapshot_ts
ASOF LEFT JOIN states b ON b.id = element_in AND period_end >= b.snapshot_ts
ASOF LEFT JOIN states c ON c.id = element_out AND transferred_at >= c.snapshot_ts
ASOF LEFT JOIN states d ON d.id = element_out AND period_end >= d.snapshot_ts
