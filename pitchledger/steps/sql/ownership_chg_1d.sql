SELECT player_id, snapshot_date, ownership_pct, ownership_chg_1d FROM ${player_trends}
