SELECT * EXCLUDE (record_no) FROM ${player_records}
