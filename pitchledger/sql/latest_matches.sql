SELECT * FROM fixture_snapshots QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC) = 1
