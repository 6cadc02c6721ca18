WITH squads AS (SELECT entry_id, list(player_id) AS squad FROM ${squad_members} GROUP BY ALL),
risers AS (
    SELECT player_id, web_name, round(ownership_chg_3d, 6) AS rise FROM ${player_trends}
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM player_snapshots) AND minutes > 0 AND rise > 0
)
SELECT entry_id, row_number() OVER (PARTITION BY entry_id ORDER BY rise DESC, player_id) AS place, player_id, web_name,
       rise AS ownership_chg_3d
FROM squads JOIN risers ON NOT list_contains(squad, player_id) QUALIFY place <= 5
