SELECT league_id, snapshot_date, snapshot_ts, id AS player_id, web_name, team_short, price_m,
       selected_by_percent AS ownership_pct
FROM ${player_records}
