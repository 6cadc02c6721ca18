SELECT DISTINCT entry_id, element_in, element_out, transferred_at FROM ${timed_transfers}
WHERE transferred_at IS NOT NULL
