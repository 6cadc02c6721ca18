SELECT league_id, entry_id, snapshot_date, snapshot_ts, run_gameweek AS event,
       document ->> 'active_chip' AS active_chip,
       TRY_CAST(record ->> 'element' AS BIGINT) AS element,
       TRY_CAST(record ->> 'slot' AS BIGINT) AS slot,
       TRY_CAST(record ->> 'multiplier' AS BIGINT) AS multiplier
FROM (SELECT *, unnest(records) AS record FROM ${daily_captures} WHERE feed = 'picks')
