SELECT league_id, snapshot_date, id, snapshot_ts FROM ${ingest_fixtures}
