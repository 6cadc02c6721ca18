WITH days AS (
    SELECT season, player_id, snapshot_date,
           (SELECT min(id) FROM season_gameweek_snapshots c WHERE is_current AND c.snapshot_date = d.snapshot_date)
               AS gameweek,
           price_m, ownership_pct, lag(ownership_pct) OVER w AS ownership_pct_prev,
           ownership_pct - lag(ownership_pct) OVER w AS ownership_chg_1d,
           ownership_pct - lag(ownership_pct, 3) OVER w AS ownership_chg_3d,
           ownership_pct - lag(ownership_pct, 7) OVER w AS ownership_chg_7d,
           price_m - lag(price_m) OVER w AS price_chg_1d,
           price_m - first_value(price_m) OVER w AS price_chg_since_start,
           if((web_name, team, element_type) IS DISTINCT FROM lag((web_name, team, element_type)) OVER w,
              snapshot_date, NULL) AS starts
    FROM ${season_player_days} d WINDOW w AS (PARTITION BY season, player_id ORDER BY snapshot_date)
)
SELECT * EXCLUDE (starts), count(starts) OVER so_far AS version, max(starts) OVER so_far AS valid_from,
       min(starts) OVER (so_far ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS valid_to
FROM days WINDOW so_far AS (PARTITION BY season, player_id ORDER BY snapshot_date)
