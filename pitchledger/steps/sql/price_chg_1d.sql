SELECT player_id, snapshot_date, price_m, price_chg_1d FROM ${player_trends}
