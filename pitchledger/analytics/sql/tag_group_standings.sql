WITH profiles AS (SELECT * FROM entry_snapshots
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY entry_id)),
members AS (SELECT DISTINCT entry_id, unnest(profile.tags) AS tag FROM profiles),
totals AS (SELECT entry_id, CAST(sum(net_points) AS BIGINT) AS total_points FROM ${gameweek_results} GROUP BY ALL)
SELECT tag, entry_id, total_points, rank() OVER (PARTITION BY tag ORDER BY total_points DESC) AS place,
       max(total_points) OVER (PARTITION BY tag) - total_points AS points_behind,
       count(*) OVER (PARTITION BY tag) AS group_size
FROM members JOIN totals USING (entry_id) WHERE tag IS NOT NULL
