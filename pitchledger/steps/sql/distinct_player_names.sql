SELECT player_id, unnest(list(DISTINCT web_name)) AS web_name FROM ${player_days} GROUP BY player_id
