WITH candidates AS (
    SELECT * FROM ${player_days}
    WHERE minutes >= 180 AND total_points > 0 AND now_cost > 0 AND ownership_pct IS NOT NULL
        AND element_type IS NOT NULL
)
SELECT snapshot_date, player_id, element_type, ownership_pct, 10 * total_points / now_cost AS points_per_million
FROM candidates c ANTI JOIN candidates r
  ON r.snapshot_date = c.snapshot_date AND r.element_type = c.element_type
 AND r.total_points * c.now_cost >= c.total_points * r.now_cost AND r.ownership_pct <= c.ownership_pct
 AND (r.total_points * c.now_cost > c.total_points * r.now_cost OR r.ownership_pct < c.ownership_pct)
