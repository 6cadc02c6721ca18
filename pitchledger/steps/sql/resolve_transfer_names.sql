WITH names AS ${distinct_player_names}
SELECT transfer.*, leaving.web_name AS sold, joining.web_name AS bought
FROM ${silver_my_transfers} transfer
LEFT JOIN names leaving ON leaving.player_id = player_out_id
LEFT JOIN names joining ON joining.player_id = player_in_id
