SELECT p.id, snapshot_date, element_type, singular_name_short AS position
FROM player_snapshots p LEFT JOIN element_types k ON k.id = element_type
