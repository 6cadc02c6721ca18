SELECT player_id, snapshot_date, pressure AS transfer_pressure FROM ${player_days}
