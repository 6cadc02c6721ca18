WITH names AS (SELECT id, arg_max(web_name, snapshot_date) AS name FROM player_snapshots GROUP BY id)
SELECT entry_id, event AS gameweek, element_out AS player_out_id, element_in AS player_in_id,
       (SELECT name FROM names WHERE id = element_out) AS sold,
       (SELECT name FROM names WHERE id = element_in) AS bought,
       element_out_cost / 10 AS price_out, element_in_cost / 10 AS price_in, transferred_at
FROM ${current_logs}
