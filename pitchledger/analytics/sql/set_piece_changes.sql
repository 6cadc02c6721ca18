WITH duties AS (
    SELECT player_id, snapshot_date, unnest(['penalties', 'corners', 'free_kicks']) AS duty,
           unnest([penalties_order, corners_and_indirect_freekicks_order, direct_freekicks_order]) AS taker
    FROM ${player_days}
)
SELECT d.player_id, d.snapshot_date, d.duty, p.taker AS old_order, d.taker AS new_order,
       CASE WHEN d.taker < p.taker THEN 'promoted' WHEN d.taker > p.taker THEN 'demoted'
            WHEN d.taker IS NULL THEN 'lost' ELSE 'gained' END AS change_type
FROM duties d ASOF JOIN duties p ON d.player_id = p.player_id AND d.duty = p.duty AND d.snapshot_date > p.snapshot_date
WHERE coalesce(d.taker != p.taker, coalesce(d.taker, p.taker) IS NOT NULL)
