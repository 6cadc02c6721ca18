WITH clubs AS (SELECT DISTINCT id, strength FROM team_snapshots QUALIFY snapshot_date = max(snapshot_date) OVER ()),
upcoming AS (
    SELECT * FROM ${latest_matches}
    WHERE finished IS NOT TRUE AND event - (
        SELECT min(id) FROM gameweek_snapshots
        WHERE is_next AND snapshot_date = (SELECT max(snapshot_date) FROM gameweek_snapshots)
    ) BETWEEN 0 AND 4
), ahead AS (
    SELECT c.id AS team_id, m.event, m.home, if(m.home = c.id, m.away, m.home) AS opponent,
           count(m.event) OVER (PARTITION BY c.id, m.event) AS that_week
    FROM clubs c LEFT JOIN upcoming m ON c.id = m.home OR c.id = m.away
)
SELECT team_id, count(event) AS n_matches, count(*) FILTER (home = team_id) AS n_home,
       5 - count(DISTINCT event) AS n_blank,
       count(DISTINCT event) FILTER (that_week > 1) AS n_double, avg(strength) AS avg_opponent_strength
FROM ahead LEFT JOIN clubs ON clubs.id = opponent GROUP BY team_id
