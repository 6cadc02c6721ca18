SELECT * REPLACE (CAST(to_json(profile) AS VARCHAR) AS profile) FROM entry_snapshots
