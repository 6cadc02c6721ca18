SELECT role, newest.* FROM roster, ${newest_silver_players} newest WHERE newest.web_name = roster.web_name
