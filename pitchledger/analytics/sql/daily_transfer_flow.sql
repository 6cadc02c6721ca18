WITH days AS (SELECT * FROM ${player_days} LEFT JOIN ${gameweek_days} USING (snapshot_date))
SELECT d.player_id, d.snapshot_date, d.gameweek, d.snapshot_date - p.snapshot_date AS days_covered,
       CASE WHEN p.id IS NOT NULL THEN
           d.transfers_in_event - if(d.gameweek IS DISTINCT FROM p.gameweek, 0, p.transfers_in_event) END AS bought,
       CASE WHEN p.id IS NOT NULL THEN
           d.transfers_out_event - if(d.gameweek IS DISTINCT FROM p.gameweek, 0, p.transfers_out_event) END AS sold,
       bought - sold AS net
FROM days d ASOF LEFT JOIN days p ON d.id = p.id AND d.snapshot_date > p.snapshot_date
