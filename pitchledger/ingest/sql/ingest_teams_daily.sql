SELECT league_id, snapshot_date, snapshot_ts,
       TRY_CAST(record ->> 'id' AS BIGINT) AS id,
       record ->> 'name' AS name,
       record ->> 'short_name' AS short_name,
       TRY_CAST(record ->> 'strength' AS BIGINT) AS strength
FROM (SELECT *, unnest(json_extract(document, '$.teams[*]')) AS record FROM ${daily_captures} WHERE feed = 'bootstrap')
