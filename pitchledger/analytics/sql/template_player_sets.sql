WITH everyone AS (SELECT count(DISTINCT entry_id) AS n FROM pick_snapshots),
owned AS (SELECT entry_id, player_id AS p, count(*) OVER (PARTITION BY player_id) / n AS share
    FROM ${squad_members}, everyone),
held (players, set_size, by_chance) AS (
    SELECT concat_ws(',', a.p, b.p), 2, a.share * b.share FROM owned a JOIN owned b USING (entry_id) WHERE a.p < b.p
    UNION ALL
    SELECT concat_ws(',', a.p, b.p, c.p), 3, a.share * b.share * c.share
    FROM owned a JOIN owned b USING (entry_id) JOIN owned c USING (entry_id) WHERE a.p < b.p AND b.p < c.p
)
SELECT players, CAST(set_size AS BIGINT) AS set_size, count(*) AS n_entries, n_entries / n AS support,
       support / by_chance AS lift
FROM held, everyone GROUP BY players, set_size, by_chance, n HAVING count(*) >= 5
