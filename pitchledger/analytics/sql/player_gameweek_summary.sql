SELECT player_id, gameweek, count(*) AS n_snapshots,
       arg_min(price_m, snapshot_date) AS price_open, arg_max(price_m, snapshot_date) AS price_close,
       min(price_m) AS price_low, max(price_m) AS price_high,
       arg_min(ownership_pct, snapshot_date) AS ownership_open,
       arg_max(ownership_pct, snapshot_date) AS ownership_close,
       arg_max(event_points, snapshot_date) AS points
FROM ${player_days} JOIN ${gameweek_days} USING (snapshot_date) GROUP BY ALL
