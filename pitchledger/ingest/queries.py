"""Run the ingest jobs on a directory of input tables. Each writes to a new scratch path and reads the result back."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from pitchledger.functions.documents import array_length
from pitchledger.ingest import captures, jobs, tables
from pitchledger.ingest.store import SnapshotStore
from pitchledger.operators.evolution import conform_to_schema
from pitchledger.runtime import new_scratch_path
from pitchledger.sources import tables as inputs
from pitchledger.sources.landing import land_payloads, read_landed
from pitchledger.sources.tables import read_payloads, read_table

LEAGUE_SNAPSHOT_FIELDS = f"league_id bigint, {inputs.SNAPSHOT_TIME_FIELDS}"
ENTRY_SNAPSHOT_FIELDS = (
    f"league_id bigint, entry_id string, {inputs.SNAPSHOT_TIME_FIELDS}"
)


def _create_temp_store(spark: SparkSession) -> SnapshotStore:
    return SnapshotStore(spark, new_scratch_path(spark, "snapshots"))


def _conform_to_schema(df: DataFrame, columns: str) -> DataFrame:
    """Conform `df`, which may have extra or missing columns, to `columns` and replace dots in names with `_`."""
    conformed = conform_to_schema(df, columns)
    return conformed.toDF(*(name.replace(".", "_") for name in conformed.columns))


def _ingest(
    spark: SparkSession, data_dir: str, table: tables.DailyTable, columns: str
) -> DataFrame:
    store = _create_temp_store(spark)
    jobs.ingest_table(read_payloads(spark, data_dir), store, table)
    return _conform_to_schema(store.folders(table.name).read(), columns)


def capture_daily_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full capture job and count the stored rows per table and day."""
    return jobs.capture_snapshots(
        read_payloads(spark, data_dir), new_scratch_path(spark, "snapshots")
    ).row_counts()


def archive_raw_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each league's daily bootstrap response, and return each archived payload's size and checksum."""
    store = _create_temp_store(spark)
    jobs.archive_payloads(read_payloads(spark, data_dir), store)
    return jobs.read_archive(store).selectExpr(
        "league_id",
        "snapshot_date",
        "snapshot_ts",
        f"bigint(coalesce({array_length('$.elements')}, 0)) AS n_elements",
        "bigint(octet_length(payload)) AS n_bytes",
        "sha2(payload, 256) AS sha256",
    )


def ingest_player_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest daily player snapshots with parsed numeric fields, prices in millions, team, position and gameweek."""
    numeric_fields = ", ".join(
        f"{name} double" for name in inputs.NUMERIC_STRING_FIELDS
    )
    columns = (
        f"{LEAGUE_SNAPSHOT_FIELDS}, {inputs.PLAYER_PLAIN_FIELDS}, {numeric_fields}, price_m double, cost_change_event_m double,"
        " cost_change_start_m double, team_name string, team_short string, position string,"
        " net_transfers_event bigint, current_gw bigint"
    )
    return _ingest(spark, data_dir, tables.PLAYERS, columns)


def ingest_teams_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest daily team snapshots."""
    return _ingest(
        spark, data_dir, tables.TEAMS, f"{LEAGUE_SNAPSHOT_FIELDS}, {inputs.TEAM_FIELDS}"
    )


def ingest_events_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest daily snapshots of the gameweek calendar."""
    columns = f"{LEAGUE_SNAPSHOT_FIELDS}, {inputs.GAMEWEEK_FIELDS}, `top_player.id` bigint, `top_player.points` bigint"
    return _ingest(spark, data_dir, tables.GAMEWEEKS, columns)


def ingest_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest daily fixture snapshots, flattening scores and keeping statistics nested."""
    columns = (
        f"{LEAGUE_SNAPSHOT_FIELDS}, id bigint, event bigint, kickoff_time string, home bigint, away bigint, finished boolean,"
        " `score.home` bigint, `score.away` bigint, stats array<struct<name: string, value: bigint>>"
    )
    return _ingest(spark, data_dir, tables.FIXTURES, columns)


def ingest_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest one flattened profile per entry and day."""
    columns = f"{ENTRY_SNAPSHOT_FIELDS}, id bigint, name string, `profile.segment` string, `profile.tags` array<string>"
    return _ingest(spark, data_dir, tables.ENTRIES, columns)


def ingest_gameweek_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest daily snapshots of each entry's gameweek results, with monetary values in millions."""
    columns = f"{ENTRY_SNAPSHOT_FIELDS}, {inputs.HISTORY_FIELDS}, value_m double, bank_m double"
    return _ingest(spark, data_dir, tables.HISTORY, columns)


def ingest_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each entry's picks, tagged with the current gameweek of their run."""
    columns = f"{ENTRY_SNAPSHOT_FIELDS}, event bigint, active_chip string, {inputs.PICK_FIELDS}"
    return _ingest(spark, data_dir, tables.PICKS, columns)


def ingest_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest daily snapshots of each entry's full transfer log, with costs in millions."""
    columns = f"{ENTRY_SNAPSHOT_FIELDS}, {inputs.TRANSFER_FIELDS}, element_in_m double, element_out_m double"
    return _ingest(spark, data_dir, tables.TRANSFERS, columns)


def current_next_gameweek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's current and next gameweek per day."""
    return captures.current_next_gameweek(read_payloads(spark, data_dir))


def validate_landed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land payloads as files, validate each against its feed's expected structure and quarantine invalid ones."""
    root = new_scratch_path(spark, "validation")
    land_payloads(
        read_table(spark, data_dir, "feed_payloads").distinct(), f"{root}/landing"
    )
    return jobs.validate_payloads(read_landed(spark, f"{root}/landing"), root)


def upsert_snapshot_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the player history, then upsert new, late and rerun captures into only the affected partitions."""
    store = _create_temp_store(spark)
    jobs.backfill_store(
        {
            "player_snapshots": read_table(
                spark, data_dir, "player_snapshots"
            ).distinct()
        },
        store,
    )
    jobs.ingest_table(read_payloads(spark, data_dir), store, tables.PLAYERS)
    columns = (
        "league_id bigint, snapshot_date date, id bigint, snapshot_ts timestamp, now_cost bigint,"
        " transfers_in_event bigint, selected_by_percent double"
    )
    return _conform_to_schema(
        store.folders(tables.PLAYERS.name).read(), columns
    ).withColumnsRenamed({"id": "player_id", "selected_by_percent": "ownership_pct"})


def replay_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the player table from the archive alone, and return fields that were added or changed type over time."""
    store = _create_temp_store(spark)
    jobs.archive_payloads(read_payloads(spark, data_dir), store)
    # `shirt` is a label even when sent as a number, so declare it as a string to avoid widening it to a double.
    jobs.replay_archive(
        store,
        store,
        [replace(tables.PLAYERS, fields=f"{tables.PLAYERS.fields}, shirt string")],
    )
    columns = (
        "league_id bigint, snapshot_date date, id bigint, web_name string, price_m double, shirt string,"
        " age double, `scouting.foot` string, `scouting.build.height_cm` bigint"
    )
    return _conform_to_schema(
        store.folders(tables.PLAYERS.name).read(), columns
    ).withColumnRenamed("id", "player_id")
