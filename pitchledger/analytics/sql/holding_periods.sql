WITH log AS (SELECT * FROM ${current_logs} WHERE transferred_at IS NOT NULL),
purchases AS (
    SELECT entry_id, element_in AS player_id, transferred_at AS bought_at, max(element_in_cost) AS paid
    FROM log WHERE element_in IS NOT NULL GROUP BY ALL
), sales AS (
    SELECT entry_id AS seller, element_out, transferred_at AS sold_at, max(element_out_cost) AS fetched FROM log
    GROUP BY ALL
)
SELECT entry_id, player_id, bought_at, sold_at, (epoch_us(sold_at) - epoch_us(bought_at)) // 1000000 AS held_seconds,
       (fetched - paid) / 10 AS profit_m
FROM purchases ASOF LEFT JOIN sales ON entry_id = seller AND player_id = element_out AND bought_at < sold_at
