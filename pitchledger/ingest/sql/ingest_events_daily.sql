SELECT league_id, snapshot_date, snapshot_ts,
       TRY_CAST(record ->> 'id' AS BIGINT) AS id,
       record ->> 'name' AS name,
       record ->> 'deadline_time' AS deadline_time,
       TRY_CAST(record ->> 'finished' AS BOOLEAN) AS finished,
       TRY_CAST(record ->> 'is_current' AS BOOLEAN) AS is_current,
       TRY_CAST(record ->> 'is_next' AS BOOLEAN) AS is_next,
       TRY_CAST(record ->> '$.top_player.id' AS BIGINT) AS top_player_id,
       TRY_CAST(record ->> '$.top_player.points' AS BIGINT) AS top_player_points
FROM (SELECT *, unnest(json_extract(document, '$.events[*]')) AS record FROM ${daily_captures} WHERE feed = 'bootstrap')
