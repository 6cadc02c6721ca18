SELECT s.snapshot_date, s.web_name, team_short, position, s.price_m, s.ownership_pct, COLUMNS('^ownership_chg'),
       s.net_transfers_event, s.form, xgi_per_90, s.status, pressure AS transfer_pressure
FROM ${newest_silver_players} s JOIN ${newest_players} USING (player_id)
WHERE s.minutes > 0 AND (s.web_name IN (SELECT web_name FROM roster)) IS NOT TRUE
