WITH changes AS (
    SELECT player_id, snapshot_date, lag(price_m) OVER priced AS old_price_m, price_m AS new_price_m,
           lag(pressure) OVER priced AS pressure_before
    FROM ${player_days} WHERE now_cost > 0
    WINDOW priced AS (PARTITION BY id ORDER BY snapshot_date) QUALIFY old_price_m != new_price_m
)
SELECT player_id, snapshot_date, old_price_m, new_price_m,
       snapshot_date - lag(snapshot_date) OVER (PARTITION BY player_id ORDER BY snapshot_date) AS days_since_change,
       pressure_before
FROM changes
