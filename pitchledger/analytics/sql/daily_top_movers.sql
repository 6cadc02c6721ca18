WITH moves AS (SELECT *, round(ownership_chg_1d, 6) AS ownership_chg FROM ${player_trends})
SELECT snapshot_date, element_type, if(ownership_chg > 0, 'up', 'down') AS direction,
       row_number() OVER (PARTITION BY snapshot_date, element_type, ownership_chg > 0 ORDER BY abs(ownership_chg) DESC,
           id)
           AS place,
       player_id, web_name, ownership_chg
FROM moves WHERE ownership_chg != 0 AND element_type IS NOT NULL QUALIFY place <= 10
