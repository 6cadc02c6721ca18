WITH RECURSIVE seasons AS (
    SELECT season, player_id, arg_max(code, snapshot_date) AS code, arg_max(web_name, snapshot_date) AS web_name,
           arg_max(total_points, snapshot_date) AS total_points, arg_max(minutes, snapshot_date) AS minutes,
           arg_min(price_m, snapshot_date) FILTER (now_cost > 0) AS price_open,
           arg_max(price_m, snapshot_date) FILTER (now_cost > 0) AS price_close
    FROM ${season_player_days} WHERE season IS NOT NULL GROUP BY season, player_id
), linked AS (
    SELECT s.*, p.season AS prev_season, p.player_id AS prev_player_id, p.total_points AS prev_points,
           s.price_open - p.price_close AS repricing_m
    FROM seasons s LEFT JOIN seasons p ON p.code = s.code AND p.season < s.season
    QUALIFY row_number() OVER (PARTITION BY s.season, s.player_id ORDER BY p.season DESC, p.player_id) = 1
), chains AS (
    SELECT season, player_id, prev_season, prev_player_id, total_points FROM linked
    UNION ALL
    SELECT c.season, c.player_id, p.prev_season, p.prev_player_id, p.total_points
    FROM chains c JOIN linked p ON p.season = c.prev_season AND p.player_id = c.prev_player_id
)
SELECT * FROM linked JOIN (
    SELECT season, player_id, count(*) AS n_seasons, CAST(sum(coalesce(total_points, 0)) AS BIGINT) AS career_points
    FROM chains GROUP BY ALL
) USING (season, player_id)
