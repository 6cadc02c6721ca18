SELECT entry_id, event AS gameweek, element_in AS player_in_id, element_out AS player_out_id,
       element_in_cost / 10 AS price_in, element_out_cost / 10 AS price_out, transferred_at, snapshot_ts
FROM ${timed_transfers}
