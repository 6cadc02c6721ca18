WITH counts AS ${snapshot_counts},
days AS (
    SELECT CAST(unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY)) AS DATE)
        AS snapshot_date
    FROM counts
), grid AS (
    SELECT snapshot_date, kind || '_snapshots' AS source
    FROM days, unnest(['player', 'team', 'gameweek', 'fixture', 'entry', 'history', 'pick', 'transfer']) AS kinds (kind)
)
SELECT source AS table_name, snapshot_date, coalesce(n, 0) AS n_rows, coalesce(n - n_distinct, 0) AS n_repeated,
       CASE WHEN n > 0 THEN 'loaded' WHEN count(n) OVER (PARTITION BY snapshot_date) = 0 THEN 'missed'
            ELSE 'absent' END AS state
FROM grid LEFT JOIN counts USING (source, snapshot_date)
