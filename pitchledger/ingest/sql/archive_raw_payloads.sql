SELECT league_id, snapshot_date, snapshot_ts, len(records) AS n_elements, strlen(payload) AS n_bytes,
       sha256(payload) AS sha256
FROM ${archived_captures}
