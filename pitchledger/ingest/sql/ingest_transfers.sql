SELECT league_id, entry_id, snapshot_date, snapshot_ts,
       TRY_CAST(record ->> 'event' AS BIGINT) AS event,
       TRY_CAST(record ->> 'element_in' AS BIGINT) AS element_in,
       TRY_CAST(record ->> 'element_out' AS BIGINT) AS element_out,
       TRY_CAST(record ->> 'element_in_cost' AS BIGINT) AS element_in_cost,
       TRY_CAST(record ->> 'element_out_cost' AS BIGINT) AS element_out_cost,
       record ->> 'time' AS "time",
       element_in_cost / 10 AS element_in_m, element_out_cost / 10 AS element_out_m
FROM (SELECT *, unnest(records) AS record FROM ${daily_captures} WHERE feed = 'transfers')
