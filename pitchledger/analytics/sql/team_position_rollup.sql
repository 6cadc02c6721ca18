SELECT snapshot_date,
       CASE grouping(league_id, team, element_type)
           WHEN 0 THEN 'position' WHEN 1 THEN 'team' WHEN 3 THEN 'league' ELSE 'all' END AS level,
       league_id, team, element_type, count(*) AS n_players, count(*) FILTER (status = 'a') AS n_available,
       CAST(sum(total_points) AS BIGINT) AS total_points, avg(price_m) AS avg_price_m,
       CAST(sum(net_transfers_event) AS BIGINT) AS net_transfers
FROM ${player_days} GROUP BY snapshot_date, ROLLUP (league_id, team, element_type)
