SELECT row_number() OVER (ORDER BY web_name NULLS FIRST) AS sort_rank, web_name FROM player_snapshots GROUP BY web_name
