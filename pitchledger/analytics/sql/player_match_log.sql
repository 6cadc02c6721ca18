WITH days AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY snapshot_ts, snapshot_date) AS n,
           count(*) OVER (PARTITION BY id) AS n_last
    FROM ${player_days}
), matches AS (
    SELECT id AS fixture_id, event AS gameweek, TRY_CAST(kickoff_time AS TIMESTAMPTZ) AS kickoff, home, away
    FROM (SELECT DISTINCT ON (id) * FROM fixture_snapshots ORDER BY id, snapshot_date DESC)
    WHERE finished AND home != away
      AND regexp_full_match(kickoff_time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
), openings AS (
    SELECT * FROM (SELECT m.*, player_id, max(n) AS n FROM matches m JOIN days ON snapshot_ts < kickoff GROUP BY ALL)
    JOIN days USING (player_id, n) WHERE team IN (home, away)
), spans AS (
    SELECT *, coalesce((SELECT min(n) FROM openings later WHERE player_id = o.player_id AND kickoff > o.kickoff),
                       n_last) AS n_closing
    FROM openings o
)
SELECT fixture_id, o.player_id, gameweek, kickoff, o.team, if(o.team = home, away, home) AS opponent,
       o.team = home AS is_home, c.minutes - o.minutes AS minutes, c.total_points - o.total_points AS points,
       c.expected_goals - o.expected_goals AS xg, c.expected_assists - o.expected_assists AS xa
FROM spans o LEFT JOIN days c ON c.player_id = o.player_id AND c.n = n_closing AND c.n != o.n
