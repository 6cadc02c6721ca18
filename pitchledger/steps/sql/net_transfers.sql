SELECT id, snapshot_date, transfers_in_event, transfers_out_event,
       transfers_in_event - transfers_out_event AS net_transfers_event
FROM player_snapshots
