SELECT league_id, snapshot_date, TRY_CAST(record ->> 'id' AS BIGINT) AS player_id, record ->> 'web_name' AS web_name,
       TRY_CAST(record ->> 'now_cost' AS BIGINT) / 10 AS price_m, record ->> 'shirt' AS shirt,
       TRY_CAST(record ->> 'age' AS DOUBLE) AS age, record ->> '$.scouting.foot' AS scouting_foot,
       TRY_CAST(record ->> '$.scouting.build.height_cm' AS BIGINT) AS scouting_build_height_cm
FROM (SELECT league_id, snapshot_date, unnest(records) AS record FROM ${archived_captures})
