WITH sides AS (
    SELECT floor(epoch(transferred_at) / 21600) AS slot, unnest([element_in, element_out]) AS player_id,
           unnest([true, false]) AS bought
    FROM ${distinct_transfers}
)
SELECT to_timestamp((slot - back) * 21600) AS window_start, player_id, count(*) FILTER (bought) AS n_in,
       count(*) FILTER (NOT bought) AS n_out, n_in - n_out AS net
FROM sides, range(4) AS shifts (back) WHERE player_id IS NOT NULL GROUP BY 1, 2
