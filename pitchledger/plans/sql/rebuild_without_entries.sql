SELECT object_name, if(n_rows IS NULL, 'skipped', 'built') AS state, n_rows
FROM unnest([
    'bronze_player_daily', 'bronze_teams_daily', 'bronze_events_daily', 'bronze_fixtures', 'bronze_my_entry',
    'bronze_my_gw_history', 'bronze_my_picks', 'bronze_my_transfers', 'silver_player_daily', 'silver_my_transfers',
    'gold_my_squad', 'gold_movers', 'gold_my_squad_latest', 'gold_value_vs_ownership', 'gold_my_transfer_log'
]) AS everything (object_name)
LEFT JOIN (
    SELECT * FROM ${rebuild_warehouse} WHERE object_name NOT LIKE 'bronze_my%' AND object_name NOT LIKE '%transfer%'
) USING (object_name)
