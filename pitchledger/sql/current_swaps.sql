SELECT DISTINCT entry_id, transferred_at, element_in, element_out FROM ${current_logs}
WHERE transferred_at IS NOT NULL AND element_in IS NOT NULL AND element_out IS NOT NULL
