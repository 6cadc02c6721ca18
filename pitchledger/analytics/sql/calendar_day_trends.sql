WITH days AS ${player_days}
SELECT d.player_id, d.snapshot_date, d.price_m, d.ownership_pct,
       d.ownership_pct - d1.ownership_pct AS ownership_chg_1d, d.ownership_pct - d3.ownership_pct AS ownership_chg_3d,
       d.ownership_pct - d7.ownership_pct AS ownership_chg_7d,
       d.price_m - d1.price_m AS price_chg_1d, d.price_m - d7.price_m AS price_chg_7d
FROM days d
LEFT JOIN days d1 ON d1.id = d.id AND d1.snapshot_date = d.snapshot_date - 1
LEFT JOIN days d3 ON d3.id = d.id AND d3.snapshot_date = d.snapshot_date - 3
LEFT JOIN days d7 ON d7.id = d.id AND d7.snapshot_date = d.snapshot_date - 7
