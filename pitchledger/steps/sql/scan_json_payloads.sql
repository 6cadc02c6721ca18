SELECT c.feed, c.league_id, c.entry_id, c.snapshot_ts, status, if(status = 'ok', len(records), 0) AS n_records
FROM ${checked_captures} c JOIN feed_payloads p USING (feed, league_id, snapshot_ts)
WHERE c.entry_id IS NOT DISTINCT FROM p.entry_id
