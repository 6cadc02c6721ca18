SELECT player_id, snapshot_date, ownership_pct, ownership_pct_prev FROM ${player_trends}
