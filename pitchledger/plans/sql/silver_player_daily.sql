SELECT p.snapshot_date, player_id, web_name, t.short_name AS team_short, t.name AS team_name,
       k.singular_name_short AS position, price_m, ownership_pct, net_transfers_event, transfers_in_event,
       transfers_out_event, total_points, event_points, form, minutes, starts,
       expected_goal_involvements_per_90 AS xgi_per_90, expected_goals, expected_assists, status, news,
       chance_of_playing_next_round, COLUMNS('_order$'), COLUMNS('_prev$|_chg_'),
       CASE WHEN least(total_points, now_cost) > 0 THEN total_points / price_m END AS points_per_million
FROM ${player_trends} p
LEFT JOIN (SELECT DISTINCT * FROM team_snapshots) t ON t.id = p.team AND t.snapshot_date = p.snapshot_date
LEFT JOIN element_types k ON k.id = p.element_type
