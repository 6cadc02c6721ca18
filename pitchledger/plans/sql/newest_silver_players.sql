SELECT * FROM ${silver_player_daily} QUALIFY rank() OVER (ORDER BY snapshot_date DESC) = 1
