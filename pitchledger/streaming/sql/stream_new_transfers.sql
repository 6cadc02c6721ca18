WITH seen AS (
    SELECT *, min(snapshot_date) OVER same AS first_seen, max(snapshot_date) OVER same AS last_seen
    FROM transfer_snapshots WINDOW same AS (PARTITION BY entry_id, event, element_in, element_out, "time")
)
SELECT entry_id, event, element_in, element_out, "time", first_seen, last_seen,
       max(element_in_cost) / 10 AS price_in, max(element_out_cost) / 10 AS price_out
FROM seen WHERE snapshot_date = last_seen GROUP BY ALL
