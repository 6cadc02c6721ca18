WITH RECURSIVE swaps AS MATERIALIZED (SELECT *, row_number() OVER () AS node FROM ${current_swaps}),
linked AS MATERIALIZED (
    SELECT s.*, p.node AS parent FROM swaps s
    LEFT JOIN swaps p ON p.entry_id = s.entry_id AND p.element_in = s.element_out
        AND p.transferred_at < s.transferred_at
    QUALIFY row_number() OVER (PARTITION BY s.node ORDER BY p.transferred_at DESC, p.element_out) = 1
), chains (node, depth, original_player_id, chain_start) AS (
    SELECT node, CAST(1 AS BIGINT), element_out, transferred_at FROM linked WHERE parent IS NULL
    UNION ALL
    SELECT linked.node, depth + 1, original_player_id, chain_start FROM chains
    JOIN linked ON linked.parent = chains.node
)
SELECT * EXCLUDE (node) FROM swaps JOIN chains USING (node)
