WITH cells AS (
    SELECT snapshot_date, column_name, cell,
           TRY_CAST(regexp_extract(cell, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE) AS number
    FROM (SELECT DISTINCT * FROM player_snapshots) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
           selected_by_percent, form, points_per_game, value_form, value_season, ep_this, ep_next,
           influence, creativity, threat, ict_index, expected_goals, expected_assists,
           expected_goal_involvements, expected_goals_conceded, expected_goals_per_90,
           expected_assists_per_90, expected_goal_involvements_per_90,
           expected_goals_conceded_per_90, saves_per_90, starts_per_90, clean_sheets_per_90,
           defensive_contribution_per_90))
)
SELECT snapshot_date, column_name, count(*) FILTER (cell IS NULL) AS n_null,
       count(cell) FILTER (number IS NULL) AS n_bad,
       count(number) AS n_good, min(number) AS min_value, max(number) AS max_value
FROM cells GROUP BY ALL
