SELECT entry_id, slot, gameweek, if(slot <= 11, 'XI', 'Bench') AS role, player_id, web_name, status, price_m,
       ownership_pct, ownership_chg_7d, price_chg_since_start
FROM ${current_picks}
LEFT JOIN (SELECT * FROM ${player_trends} QUALIFY snapshot_date = max(snapshot_date) OVER ()) USING (player_id)
