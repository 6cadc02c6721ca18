SELECT DISTINCT * FROM ${timed_transfers} QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY entry_id)
