-- One row per player and day, with number text read as numbers.
SELECT *, id AS player_id, now_cost / 10 AS price_m, selected_by_percent AS ownership_pct,
       transfers_in_event - transfers_out_event AS net_transfers_event,
       CASE WHEN ownership_pct > 0 THEN net_transfers_event / (ownership_pct * 100000) END AS pressure
FROM (
    SELECT DISTINCT league_id, snapshot_date, snapshot_ts,
           id, web_name, team, element_type, now_cost, cost_change_event, cost_change_start,
           transfers_in_event, transfers_out_event, total_points, event_points, minutes, starts, status,
           news, chance_of_playing_next_round, penalties_order, corners_and_indirect_freekicks_order,
           direct_freekicks_order,
           TRY_CAST(regexp_extract(
               COLUMNS('^(selected_by|form|points_per|value_|ep_|expected_|influence|creativity|threat|ict_)|_per_90$'),
               '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE)
    FROM player_snapshots
)
