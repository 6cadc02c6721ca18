WITH readings AS (
    SELECT player_id, snapshot_date, unnest(['now_cost', 'status']) AS field, web_name,
           unnest([CAST(now_cost AS VARCHAR), status]) AS new_value
    FROM ${player_days} SEMI JOIN roster USING (web_name)
)
SELECT * EXCLUDE (new_value), lag(new_value) OVER (PARTITION BY player_id, field ORDER BY snapshot_date) AS old_value,
       new_value
FROM readings WHERE new_value IS NOT NULL QUALIFY old_value != new_value
