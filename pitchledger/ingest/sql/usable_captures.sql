-- The captures that can be stored, with the current and next gameweek of their run.
WITH checked AS ${checked_captures},
runs AS (
    SELECT league_id, snapshot_ts,
           TRY_CAST([e ->> 'id' FOR e IN events IF (e ->> 'is_current') = 'true'][1] AS BIGINT) AS run_gameweek,
           TRY_CAST([e ->> 'id' FOR e IN events IF (e ->> 'is_next') = 'true'][1] AS BIGINT) AS next_gameweek
    FROM (SELECT *, json_extract(document, '$.events[*]') AS events FROM checked
        WHERE feed = 'bootstrap' AND status = 'ok')
)
SELECT * EXCLUDE (payload, status) FROM checked LEFT JOIN runs USING (league_id, snapshot_ts)
WHERE CASE feed WHEN 'fixtures' THEN json_type(document) = 'ARRAY'
                WHEN 'picks' THEN status = 'ok' AND run_gameweek IS NOT NULL ELSE status = 'ok' END
