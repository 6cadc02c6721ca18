WITH ids AS (
    SELECT role, (SELECT min(id) FROM player_snapshots p WHERE p.web_name = roster.web_name) AS player_id FROM roster
), today AS ${newest_silver_players}
SELECT view_name, role, player_id, web_name, team_short, position, price_m, ownership_pct, COLUMNS('^ownership_chg'),
       net_transfers_event
FROM (
    SELECT 'gold_my_squad_latest' AS view_name, * FROM ids JOIN today USING (player_id)
    UNION ALL BY NAME
    SELECT 'gold_movers' AS view_name, * EXCLUDE (player_id) FROM today ANTI JOIN ids USING (player_id)
    WHERE minutes > 0
)
