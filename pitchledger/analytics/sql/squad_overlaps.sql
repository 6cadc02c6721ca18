-- Every pair of entries with a player in common.
WITH owned AS (SELECT *, count(*) OVER (PARTITION BY entry_id) AS size FROM ${squad_members})
SELECT a.entry_id AS entry_a, b.entry_id AS entry_b, count(*) AS n_shared,
       n_shared / (a.size + b.size - n_shared) AS similarity
FROM owned a JOIN owned b USING (player_id) GROUP BY a.entry_id, b.entry_id, a.size, b.size
