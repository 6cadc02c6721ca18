SELECT player_id, snapshot_date, price_m, ownership_pct, COLUMNS('_prev$|_chg_') FROM ${player_trends}
