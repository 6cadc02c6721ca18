SELECT league_id, entry_id, snapshot_date, snapshot_ts,
       TRY_CAST(record ->> 'event' AS BIGINT) AS event,
       TRY_CAST(record ->> 'points' AS BIGINT) AS points,
       TRY_CAST(record ->> 'event_transfers_cost' AS BIGINT) AS event_transfers_cost,
       TRY_CAST(record ->> 'value' AS BIGINT) AS value,
       TRY_CAST(record ->> 'bank' AS BIGINT) AS bank,
       value / 10 AS value_m, bank / 10 AS bank_m
FROM (SELECT *, unnest(records) AS record FROM ${daily_captures} WHERE feed = 'history')
