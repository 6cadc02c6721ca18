WITH places AS (
    SELECT * FROM (SELECT DISTINCT snapshot_date FROM player_snapshots), (SELECT DISTINCT * FROM roster)
), fits AS (
    SELECT snapshot_date, web_name, role, count(id) AS n, min(status) AS status, min(price_m) AS price_m,
           min(total_points) AS total_points, min(ownership_pct) AS ownership_pct
    FROM places LEFT JOIN ${player_days} USING (snapshot_date, web_name) GROUP BY ALL
)
SELECT snapshot_date, role, count(*) FILTER (n = 1) AS n_players, count(*) FILTER (n > 1) AS n_ambiguous,
       count(*) FILTER (n = 0) AS n_unmatched, count(*) FILTER (n = 1 AND status != 'a') AS n_unavailable,
       sum(price_m) FILTER (n = 1) AS worth_m, CAST(sum(total_points) FILTER (n = 1) AS BIGINT) AS total_points,
       avg(ownership_pct) FILTER (n = 1) AS avg_ownership_pct
FROM fits GROUP BY ALL
