SELECT * EXCLUDE (profile), profile.segment AS profile_segment, profile.tags AS profile_tags FROM entry_snapshots
