WITH days AS (
    SELECT DISTINCT id AS fixture_id, snapshot_date, event AS new_gameweek,
           TRY_CAST(regexp_extract(kickoff_time, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)$')
               AS TIMESTAMPTZ)
               AS new_kickoff
    FROM fixture_snapshots
), compared AS (
    SELECT *, lag(new_gameweek) OVER w AS old_gameweek, lag(new_kickoff) OVER w AS old_kickoff, row_number() OVER w AS n
    FROM days WINDOW w AS (PARTITION BY fixture_id ORDER BY snapshot_date)
)
SELECT fixture_id, snapshot_date,
       CASE WHEN (old_kickoff IS NULL) = (new_kickoff IS NULL) THEN 'moved'
            WHEN new_kickoff IS NULL THEN 'postponed' ELSE 'rescheduled' END AS change_type,
       old_gameweek, new_gameweek, old_kickoff, new_kickoff
FROM compared
WHERE n > 1 AND (old_gameweek IS DISTINCT FROM new_gameweek OR old_kickoff IS DISTINCT FROM new_kickoff)
