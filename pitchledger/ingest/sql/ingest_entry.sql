SELECT league_id, entry_id, snapshot_date, snapshot_ts,
       TRY_CAST(record ->> 'id' AS BIGINT) AS id,
       record ->> 'name' AS name,
       record ->> '$.profile.segment' AS profile_segment,
       json_transform(record -> '$.profile.tags', '["VARCHAR"]') AS profile_tags
FROM (SELECT *, document AS record FROM ${daily_captures} WHERE feed = 'entry')
