WITH matches AS (SELECT * FROM ${latest_matches}
    WHERE finished AND score.home + score.away IS NOT NULL AND home != away),
sides (league_id, team_id, scored, conceded) AS (
    SELECT league_id, home, score.home, score.away FROM matches
    UNION ALL SELECT league_id, away, score.away, score.home FROM matches
), clubs AS (
    SELECT league_id, team_id, count(*) AS played, count(*) FILTER (scored > conceded) AS won,
           count(*) FILTER (scored = conceded) AS drawn, count(*) FILTER (scored < conceded) AS lost,
           CAST(sum(scored) AS BIGINT) AS goals_for, CAST(sum(conceded) AS BIGINT) AS goals_against,
           3 * won + drawn AS points
    FROM sides GROUP BY league_id, team_id
)
SELECT *, rank() OVER (PARTITION BY league_id ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC)
    AS place
FROM clubs
