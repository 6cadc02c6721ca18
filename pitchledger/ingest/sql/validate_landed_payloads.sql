SELECT feed, snapshot_date, status, count(*) AS n_captures,
       CAST(sum(if(status = 'ok', len(records), 0)) AS BIGINT) AS n_records
FROM ${checked_captures} GROUP BY ALL
