SELECT bronze AS table_name, count(*) AS n_partitions, CAST(sum(n) AS BIGINT) AS n_rows,
       min(snapshot_date) AS oldest, max(snapshot_date) AS newest
FROM ${snapshot_counts} GROUP BY ALL
