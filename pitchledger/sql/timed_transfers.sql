-- Every transfer row, with its time read as an instant.
SELECT *,
       TRY_CAST(regexp_extract("time", '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)$') AS TIMESTAMPTZ)
           AS transferred_at
FROM transfer_snapshots
