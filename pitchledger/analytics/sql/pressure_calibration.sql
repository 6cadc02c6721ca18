WITH days AS (SELECT *, round(pressure, 6) AS rounded FROM ${player_days} WHERE now_cost > 0)
SELECT len([edge FOR edge IN CAST([-0.2, -0.1, -0.05, 0, 0.05, 0.1, 0.2] AS DOUBLE[]) IF edge <= d.rounded]) AS band,
       count(*) AS n_cases, count(*) FILTER (n.now_cost > d.now_cost) AS n_rises,
       count(*) FILTER (n.now_cost < d.now_cost) AS n_falls, n_rises / n_cases AS rise_rate,
       n_falls / n_cases AS fall_rate
FROM days d JOIN days n ON n.id = d.id AND n.snapshot_date = d.snapshot_date + 1
WHERE d.pressure IS NOT NULL GROUP BY 1
