SELECT web_name, team_short, position, price_m, ownership_pct, total_points, points_per_million, xgi_per_90, minutes
FROM ${newest_silver_players} WHERE minutes >= 180
