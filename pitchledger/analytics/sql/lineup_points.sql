WITH scores AS (SELECT player_id, gameweek, points AS score FROM ${player_gameweek_summary})
SELECT entry_id, gameweek, CAST(coalesce(sum(score * multiplier), 0) AS BIGINT) AS points,
       CAST(coalesce(sum(score * multiplier) FILTER (multiplier >= 2), 0) AS BIGINT) AS captain_points,
       CAST(coalesce(sum(score) FILTER (coalesce(multiplier, 0) = 0), 0) AS BIGINT) AS bench_points,
       count(*) - count(score) AS n_unknown, max(reported.points) AS reported_points
FROM ${lineups} LEFT JOIN scores USING (player_id, gameweek)
LEFT JOIN ${gameweek_results} reported USING (entry_id, gameweek)
GROUP BY entry_id, gameweek
