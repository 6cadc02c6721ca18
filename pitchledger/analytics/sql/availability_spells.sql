WITH days AS (
    SELECT *, min(snapshot_date) FILTER (status = 'a') OVER (PARTITION BY id ORDER BY snapshot_date DESC) AS return_date
    FROM ${player_days}
)
SELECT player_id, min(snapshot_date) AS start_date, max(snapshot_date) AS end_date, count(*) AS n_snapshots,
       first(status ORDER BY snapshot_date) AS first_status, first(news ORDER BY snapshot_date) AS first_news,
       return_date,
       last(ownership_pct ORDER BY snapshot_date) - first(ownership_pct ORDER BY snapshot_date) AS ownership_chg
FROM days WHERE status != 'a' GROUP BY player_id, return_date
