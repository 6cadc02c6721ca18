SELECT league_id, snapshot_date, run_gameweek AS current_gw, next_gameweek AS next_gw
FROM ${daily_captures} WHERE feed = 'bootstrap'
