WITH days AS ${player_days},
steps AS (
    SELECT snapshot_date AS later_day, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM days GROUP BY snapshot_date QUALIFY previous_date IS NOT NULL
), compared AS (
    SELECT later_day, player_id, previous_date,
           CASE WHEN a.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
           concat_ws(',', if(a.element_type IS DISTINCT FROM b.element_type, 'element_type', NULL),
                     if(a.news IS DISTINCT FROM b.news, 'news', NULL),
                     if(a.now_cost IS DISTINCT FROM b.now_cost, 'now_cost', NULL),
                     if(a.penalties_order IS DISTINCT FROM b.penalties_order, 'penalties_order', NULL),
                     if(a.status IS DISTINCT FROM b.status, 'status', NULL),
                     if(a.team IS DISTINCT FROM b.team, 'team', NULL),
                     if(a.web_name IS DISTINCT FROM b.web_name, 'web_name', NULL)) AS differing
    FROM (SELECT * FROM steps JOIN days ON snapshot_date = previous_date) a
    FULL JOIN (SELECT * FROM steps JOIN days ON snapshot_date = later_day) b USING (later_day, previous_date, player_id)
)
SELECT later_day AS snapshot_date, player_id, previous_date, change_type,
       if(change_type = 'changed', differing, NULL) AS changed_fields
FROM compared WHERE change_type != 'changed' OR differing != ''
