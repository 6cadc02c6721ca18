-- The enriched player records of each daily capture, with their place in its list.
WITH captures AS (SELECT * FROM ${daily_captures} WHERE feed = 'bootstrap'),
listed AS (
    SELECT league_id, snapshot_date, snapshot_ts, run_gameweek, list_name,
           unnest(json_extract(document -> list_name, '$[*]')) AS record,
           unnest(range(CAST(json_array_length(document -> list_name) AS BIGINT))) AS record_no
    FROM captures, unnest(['elements', 'teams', 'element_types']) AS lists (list_name)
), last_listed AS (
    SELECT league_id, snapshot_date, list_name, TRY_CAST(record ->> 'id' AS BIGINT) AS id,
           arg_max(record, record_no) AS entry
    FROM listed WHERE list_name != 'elements' GROUP BY ALL
), players AS (
    SELECT league_id, snapshot_date, snapshot_ts, run_gameweek, record_no,
           TRY_CAST(record ->> 'id' AS BIGINT) AS id,
           record ->> 'web_name' AS web_name,
           TRY_CAST(record ->> 'team' AS BIGINT) AS team,
           TRY_CAST(record ->> 'element_type' AS BIGINT) AS element_type,
           TRY_CAST(record ->> 'now_cost' AS BIGINT) AS now_cost,
           TRY_CAST(record ->> 'cost_change_event' AS BIGINT) AS cost_change_event,
           TRY_CAST(record ->> 'cost_change_start' AS BIGINT) AS cost_change_start,
           TRY_CAST(record ->> 'transfers_in_event' AS BIGINT) AS transfers_in_event,
           TRY_CAST(record ->> 'transfers_out_event' AS BIGINT) AS transfers_out_event,
           TRY_CAST(record ->> 'total_points' AS BIGINT) AS total_points,
           TRY_CAST(record ->> 'event_points' AS BIGINT) AS event_points,
           TRY_CAST(record ->> 'minutes' AS BIGINT) AS minutes,
           TRY_CAST(record ->> 'starts' AS BIGINT) AS starts,
           record ->> 'status' AS status,
           record ->> 'news' AS news,
           TRY_CAST(record ->> 'chance_of_playing_next_round' AS BIGINT) AS chance_of_playing_next_round,
           TRY_CAST(record ->> 'penalties_order' AS BIGINT) AS penalties_order,
           TRY_CAST(record ->> 'corners_and_indirect_freekicks_order' AS BIGINT)
               AS corners_and_indirect_freekicks_order,
           TRY_CAST(record ->> 'direct_freekicks_order' AS BIGINT) AS direct_freekicks_order,
           nullif(TRY_CAST(record ->> 'selected_by_percent' AS DOUBLE), 'NaN') AS selected_by_percent,
           nullif(TRY_CAST(record ->> 'form' AS DOUBLE), 'NaN') AS form,
           nullif(TRY_CAST(record ->> 'points_per_game' AS DOUBLE), 'NaN') AS points_per_game,
           nullif(TRY_CAST(record ->> 'value_form' AS DOUBLE), 'NaN') AS value_form,
           nullif(TRY_CAST(record ->> 'value_season' AS DOUBLE), 'NaN') AS value_season,
           nullif(TRY_CAST(record ->> 'ep_this' AS DOUBLE), 'NaN') AS ep_this,
           nullif(TRY_CAST(record ->> 'ep_next' AS DOUBLE), 'NaN') AS ep_next,
           nullif(TRY_CAST(record ->> 'influence' AS DOUBLE), 'NaN') AS influence,
           nullif(TRY_CAST(record ->> 'creativity' AS DOUBLE), 'NaN') AS creativity,
           nullif(TRY_CAST(record ->> 'threat' AS DOUBLE), 'NaN') AS threat,
           nullif(TRY_CAST(record ->> 'ict_index' AS DOUBLE), 'NaN') AS ict_index,
           nullif(TRY_CAST(record ->> 'expected_goals' AS DOUBLE), 'NaN') AS expected_goals,
           nullif(TRY_CAST(record ->> 'expected_assists' AS DOUBLE), 'NaN') AS expected_assists,
           nullif(TRY_CAST(record ->> 'expected_goal_involvements' AS DOUBLE), 'NaN') AS expected_goal_involvements,
           nullif(TRY_CAST(record ->> 'expected_goals_conceded' AS DOUBLE), 'NaN') AS expected_goals_conceded,
           nullif(TRY_CAST(record ->> 'expected_goals_per_90' AS DOUBLE), 'NaN') AS expected_goals_per_90,
           nullif(TRY_CAST(record ->> 'expected_assists_per_90' AS DOUBLE), 'NaN') AS expected_assists_per_90,
           nullif(TRY_CAST(record ->> 'expected_goal_involvements_per_90' AS DOUBLE), 'NaN')
               AS expected_goal_involvements_per_90,
           nullif(TRY_CAST(record ->> 'expected_goals_conceded_per_90' AS DOUBLE), 'NaN')
               AS expected_goals_conceded_per_90,
           nullif(TRY_CAST(record ->> 'saves_per_90' AS DOUBLE), 'NaN') AS saves_per_90,
           nullif(TRY_CAST(record ->> 'starts_per_90' AS DOUBLE), 'NaN') AS starts_per_90,
           nullif(TRY_CAST(record ->> 'clean_sheets_per_90' AS DOUBLE), 'NaN') AS clean_sheets_per_90,
           nullif(TRY_CAST(record ->> 'defensive_contribution_per_90' AS DOUBLE), 'NaN')
               AS defensive_contribution_per_90,
           bool_or(json_exists(record, '$.transfers_in_event')) OVER capture AS counts_in,
           bool_or(json_exists(record, '$.transfers_out_event')) OVER capture AS counts_out
    FROM listed WHERE list_name = 'elements'
    WINDOW capture AS (PARTITION BY league_id, snapshot_date)
)
SELECT p.* EXCLUDE (run_gameweek, counts_in, counts_out),
       now_cost / 10 AS price_m, cost_change_event / 10 AS cost_change_event_m,
       cost_change_start / 10 AS cost_change_start_m,
       t.entry ->> 'name' AS team_name, t.entry ->> 'short_name' AS team_short,
       k.entry ->> 'singular_name_short' AS position,
       if(counts_in, transfers_in_event, 0) - if(counts_out, transfers_out_event, 0) AS net_transfers_event,
       run_gameweek AS current_gw
FROM players p
LEFT JOIN last_listed t ON t.list_name = 'teams' AND t.id = p.team
                       AND t.league_id = p.league_id AND t.snapshot_date = p.snapshot_date
LEFT JOIN last_listed k ON k.list_name = 'element_types' AND k.id = p.element_type
                       AND k.league_id = p.league_id AND k.snapshot_date = p.snapshot_date
