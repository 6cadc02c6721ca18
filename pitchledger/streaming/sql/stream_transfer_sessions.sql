WITH gaps AS (
    SELECT *, epoch_us(transferred_at) - lag(epoch_us(transferred_at))
        OVER (PARTITION BY entry_id ORDER BY transferred_at) AS gap
    FROM ${distinct_transfers}
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY entry_id ORDER BY transferred_at) AS sitting
    FROM gaps
)
SELECT entry_id, min(transferred_at) AS session_start, max(transferred_at) AS session_end, count(*) AS n_transfers,
       count(DISTINCT element_in) AS n_bought
FROM numbered GROUP BY entry_id, sitting
