WITH owned AS ${squad_members},
market AS (SELECT * FROM ${newest_players} WHERE now_cost > 0),
banks AS (SELECT entry_id, first(bank ORDER BY snapshot_date DESC, event DESC) AS bank FROM history_snapshots
    GROUP BY ALL)
SELECT o.entry_id, m.player_id, r.player_id AS replacement_id, r.form - m.form AS form_gain,
       (r.now_cost - m.now_cost) / 10 AS extra_cost_m
FROM owned o JOIN market m USING (player_id) LEFT JOIN banks USING (entry_id)
JOIN market r ON r.element_type = m.element_type AND r.status = 'a' AND r.form > m.form
             AND r.now_cost <= m.now_cost + coalesce(bank, 0)
ANTI JOIN owned already ON already.entry_id = o.entry_id AND already.player_id = r.player_id
QUALIFY row_number() OVER (PARTITION BY o.entry_id, m.player_id ORDER BY r.form DESC, r.now_cost, r.player_id) = 1
