WITH logged AS (
    SELECT entry_id, event, element_in, element_out, "time", snapshot_date,
           max(element_in_cost) AS bought, max(element_out_cost) AS sold
    FROM transfer_snapshots GROUP BY ALL
), captures AS (
    SELECT entry_id, snapshot_date,
           lead(snapshot_date) OVER (PARTITION BY entry_id ORDER BY snapshot_date) AS revised_on
    FROM logged GROUP BY entry_id, snapshot_date QUALIFY revised_on IS NOT NULL
)
SELECT a.entry_id, a.event, a.element_in, a.element_out, a."time", revised_on,
       if(b.entry_id IS NULL, 'withdrawn', 'corrected') AS revision,
       (b.bought - a.bought) / 10 AS price_in_chg, (b.sold - a.sold) / 10 AS price_out_chg
FROM logged a JOIN captures USING (entry_id, snapshot_date)
LEFT JOIN logged b
  ON b.entry_id = a.entry_id AND b.snapshot_date = revised_on
 AND (b.event, b.element_in, b.element_out, b."time")
     IS NOT DISTINCT FROM (a.event, a.element_in, a.element_out, a."time")
WHERE b.entry_id IS NULL OR (b.bought, b.sold) IS DISTINCT FROM (a.bought, a.sold)
