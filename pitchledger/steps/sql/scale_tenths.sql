SELECT id, snapshot_date, now_cost, cost_change_event, cost_change_start, now_cost / 10 AS price_m,
       cost_change_event / 10 AS cost_change_event_m, cost_change_start / 10 AS cost_change_start_m
FROM player_snapshots
