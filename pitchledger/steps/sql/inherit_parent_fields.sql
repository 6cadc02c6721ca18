SELECT snapshot_date, slot, entry_id, event, active_chip FROM ${ingest_picks}
