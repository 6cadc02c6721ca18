SELECT object_name, if(built.n_rows IS NULL, 'skipped', 'built') AS state, built.n_rows
FROM ${rebuild_without_entries} LEFT JOIN (
    SELECT * FROM ${rebuild_warehouse}
    WHERE object_name IN ('bronze_my_transfers', 'silver_my_transfers', 'gold_my_squad')
) built USING (object_name)
