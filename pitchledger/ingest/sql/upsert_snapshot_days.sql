WITH captured AS ${player_records}
SELECT league_id, snapshot_date, id AS player_id, snapshot_ts, now_cost, transfers_in_event,
       selected_by_percent AS ownership_pct
FROM captured
UNION ALL
SELECT league_id, snapshot_date, id, snapshot_ts, now_cost, transfers_in_event, selected_by_percent
FROM ${player_days} ANTI JOIN captured USING (league_id, snapshot_date)
