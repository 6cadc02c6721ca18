WITH weeks AS (SELECT entry_id, gameweek, list(player_id) AS held FROM ${lineups} GROUP BY ALL),
logs AS (SELECT entry_id, event, list(element_in) AS bought, list(element_out) AS sold FROM ${current_logs}
    GROUP BY ALL),
involved AS (
    SELECT w.entry_id, w.gameweek, w.held, p.held AS held_before, coalesce(bought, []) AS ins,
           coalesce(sold, []) AS outs,
           unnest(list_distinct(w.held || p.held || ins || outs)) AS player_id
    FROM weeks w JOIN weeks p ON p.entry_id = w.entry_id AND p.gameweek = w.gameweek - 1
    LEFT JOIN logs ON logs.entry_id = w.entry_id AND logs.event = w.gameweek
)
SELECT entry_id, gameweek, player_id,
       CAST(list_contains(held, player_id) AS BIGINT) - CAST(list_contains(held_before, player_id) AS BIGINT)
           AS lineup_change,
       len([p FOR p IN ins IF p = player_id]) - len([p FOR p IN outs IF p = player_id]) AS logged_change
FROM involved WHERE lineup_change != logged_change
