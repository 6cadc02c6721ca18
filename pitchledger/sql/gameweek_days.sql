SELECT snapshot_date, min(id) AS gameweek FROM gameweek_snapshots WHERE is_current GROUP BY ALL
