SELECT player_id, snapshot_date, price_m, price_chg_since_start FROM ${player_trends}
