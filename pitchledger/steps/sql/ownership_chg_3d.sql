SELECT player_id, snapshot_date, ownership_pct, ownership_chg_3d FROM ${player_trends}
