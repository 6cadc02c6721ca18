WITH totals AS (
    SELECT *, CAST(sum(net_points) OVER (PARTITION BY entry_id ORDER BY gameweek) AS BIGINT) AS total_points
    FROM ${gameweek_results}
), ranked AS (SELECT *, rank() OVER (PARTITION BY gameweek ORDER BY total_points DESC) AS place FROM totals)
SELECT r.entry_id, r.gameweek, r.net_points, r.total_points, r.place, p.place - r.place AS places_gained,
       r.value / 10 AS value_m, r.bank / 10 AS bank_m
FROM ranked r LEFT JOIN ranked p ON p.entry_id = r.entry_id AND p.gameweek = r.gameweek - 1
