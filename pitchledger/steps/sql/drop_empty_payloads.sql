SELECT c.feed, c.league_id, c.entry_id, c.snapshot_ts
FROM ${usable_captures} c JOIN feed_payloads p USING (feed, league_id, snapshot_ts)
WHERE c.entry_id IS NOT DISTINCT FROM p.entry_id AND feed NOT IN ('bootstrap', 'fixtures')
