-- One row per player id and day of the earlier seasons, with the season that the calendar implies.
WITH announced AS (
    SELECT snapshot_date AS since, year(timezone('UTC', TRY_CAST(deadline_time AS TIMESTAMPTZ))) AS season
    FROM season_gameweek_snapshots
    WHERE id = 1 AND regexp_full_match(deadline_time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
)
SELECT DISTINCT *, id AS player_id, now_cost / 10 AS price_m,
       TRY_CAST(regexp_extract(selected_by_percent, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE)
           AS ownership_pct,
       (SELECT arg_max(season, since) FROM announced WHERE since <= snapshot_date) AS season
FROM season_player_snapshots
