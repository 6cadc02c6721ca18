WITH played AS (SELECT entry_id, gameweek, max(active_chip) AS active_chip FROM ${lineups} GROUP BY ALL),
scored AS (SELECT * FROM played LEFT JOIN ${gameweek_results} USING (entry_id, gameweek)),
field AS (
    SELECT gameweek, count(*) AS n_lineups, avg(points) FILTER (active_chip IS NULL) AS usual FROM scored GROUP BY ALL
)
SELECT gameweek, active_chip, count(*) AS n_entries, avg(points) AS avg_points,
       100 * n_entries / n_lineups AS played_pct, avg_points - usual AS edge
FROM scored JOIN field USING (gameweek) WHERE active_chip IS NOT NULL
GROUP BY gameweek, active_chip, n_lineups, usual
