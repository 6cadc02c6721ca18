SELECT DISTINCT entry_id, player_id FROM ${current_picks}
