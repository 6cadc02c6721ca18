SELECT league_id, entry_id, snapshot_date, CAST(unnest(range(len(records))) AS INTEGER) AS record_no,
       unnest(records) ->> 'time' AS "time"
FROM ${daily_captures} WHERE feed = 'transfers'
