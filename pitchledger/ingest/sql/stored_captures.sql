-- The records that each counting capture gives each table.
SELECT table_name, snapshot_date, snapshot_ts,
       if(feed = 'entry', 1, json_array_length(json_extract(document, path))) AS n_records
FROM ${daily_captures} JOIN (VALUES
    ('player_daily', 'bootstrap', '$.elements'), ('teams_daily', 'bootstrap', '$.teams'),
    ('events_daily', 'bootstrap', '$.events'), ('fixtures', 'fixtures', '$'), ('my_entry', 'entry', '$'),
    ('my_gw_history', 'history', '$.current'), ('my_picks', 'picks', '$.picks'), ('my_transfers', 'transfers', '$')
) AS daily (table_name, feed, path) USING (feed)
WHERE n_records > 0
