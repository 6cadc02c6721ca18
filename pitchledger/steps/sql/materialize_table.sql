SELECT entry_id, snapshot_date, snapshot_ts, event, active_chip, element, slot, multiplier FROM pick_snapshots
