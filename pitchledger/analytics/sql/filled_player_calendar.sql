WITH days AS ${player_days},
calendar AS (
    SELECT player_id,
           CAST(unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY)) AS DATE)
               AS calendar_date
    FROM days GROUP BY player_id
)
SELECT player_id, calendar_date, max(snapshot_date) = calendar_date AS is_observed,
       arg_max(price_m, snapshot_date) AS price_m, arg_max(ownership_pct, snapshot_date) AS ownership_pct,
       calendar_date - max(snapshot_date) FILTER (ownership_pct IS NOT NULL) AS ownership_age_days
FROM calendar JOIN days USING (player_id) WHERE snapshot_date <= calendar_date
GROUP BY player_id, calendar_date
