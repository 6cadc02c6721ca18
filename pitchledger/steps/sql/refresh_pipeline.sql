SELECT 'bronze_' || table_name AS table_name, count(*) AS n_partitions, CAST(sum(n_rows) AS BIGINT) AS n_rows,
       min(snapshot_date) AS oldest, max(snapshot_date) AS newest
FROM ${capture_daily_snapshots} GROUP BY ALL
