SELECT player_id, min(snapshot_date) OVER (PARTITION BY id) AS first_seen, snapshot_date AS last_seen, web_name, team,
       status, price_m, ownership_pct
FROM ${player_days} QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY id)
