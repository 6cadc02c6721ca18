SELECT table_name, snapshot_date, CAST(sum(n_records) AS BIGINT) AS n_rows FROM ${stored_captures} GROUP BY ALL
