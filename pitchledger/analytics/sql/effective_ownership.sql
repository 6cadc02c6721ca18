WITH picks AS (SELECT *, count(DISTINCT entry_id) OVER (PARTITION BY gameweek) AS n_lineups FROM ${lineups})
SELECT gameweek, player_id, count(DISTINCT entry_id) AS n_owners,
       count(DISTINCT entry_id) FILTER (slot <= 11) AS n_starting,
       count(DISTINCT entry_id) FILTER (multiplier >= 2) AS n_captains, 100 * n_owners / n_lineups AS owned_pct,
       100 * sum(coalesce(multiplier, 0)) / n_lineups AS effective_pct
FROM picks GROUP BY gameweek, player_id, n_lineups
