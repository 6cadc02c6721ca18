WITH bronze AS ${load_bronze_tables},
derived (object_name, object_type, n_rows, needs) AS (
    SELECT 'gold_my_squad', 'table', count(*), CAST([] AS VARCHAR[]) FROM roster
    UNION ALL SELECT 'silver_player_daily', 'table', count(*), ['bronze_player_daily'] FROM ${silver_player_daily}
    UNION ALL SELECT 'silver_my_transfers', 'table', count(*), ['bronze_my_transfers'] FROM ${silver_my_transfers}
    UNION ALL SELECT 'gold_movers', 'view', count(*), ['bronze_player_daily'] FROM ${gold_movers}
    UNION ALL SELECT 'gold_my_squad_latest', 'view', count(*), ['bronze_player_daily'] FROM ${gold_my_squad_latest}
    UNION ALL SELECT 'gold_value_vs_ownership', 'view', count(*), ['bronze_player_daily']
    FROM ${gold_value_vs_ownership}
    UNION ALL SELECT 'gold_my_transfer_log', 'view', count(*), ['bronze_player_daily', 'bronze_my_transfers']
              FROM ${gold_my_transfer_log}
)
SELECT table_name AS object_name, 'table' AS object_type, n_rows FROM bronze
UNION ALL
SELECT object_name, object_type, n_rows FROM derived
WHERE list_has_all((SELECT coalesce(list(table_name), []) FROM bronze), needs)
