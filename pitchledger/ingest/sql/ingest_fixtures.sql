SELECT league_id, snapshot_date, snapshot_ts,
       TRY_CAST(record ->> 'id' AS BIGINT) AS id,
       TRY_CAST(record ->> 'event' AS BIGINT) AS event,
       record ->> 'kickoff_time' AS kickoff_time,
       TRY_CAST(record ->> 'home' AS BIGINT) AS home,
       TRY_CAST(record ->> 'away' AS BIGINT) AS away,
       TRY_CAST(record ->> 'finished' AS BOOLEAN) AS finished,
       TRY_CAST(record ->> '$.score.home' AS BIGINT) AS score_home,
       TRY_CAST(record ->> '$.score.away' AS BIGINT) AS score_away,
       json_transform(record -> 'stats', '[{"name": "VARCHAR", "value": "BIGINT"}]') AS stats
FROM (SELECT *, unnest(records) AS record FROM ${daily_captures} WHERE feed = 'fixtures')
