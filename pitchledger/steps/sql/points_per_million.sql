SELECT player_id, snapshot_date, total_points, price_m, points_per_million FROM ${silver_player_daily}
