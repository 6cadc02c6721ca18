"""Schemas, keys, and batch and streaming readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchledger.runtime import empty_dataframe, spread
from pitchledger.sources import filesystem

# Numeric player fields that the feed sends as strings, in feed order.
NUMERIC_STRING_FIELDS = (
    "selected_by_percent",
    "form",
    "points_per_game",
    "value_form",
    "value_season",
    "ep_this",
    "ep_next",
    "influence",
    "creativity",
    "threat",
    "ict_index",
    "expected_goals",
    "expected_assists",
    "expected_goal_involvements",
    "expected_goals_conceded",
    "expected_goals_per_90",
    "expected_assists_per_90",
    "expected_goal_involvements_per_90",
    "expected_goals_conceded_per_90",
    "saves_per_90",
    "starts_per_90",
    "clean_sheets_per_90",
    "defensive_contribution_per_90",
)

# The documented fields of each feed record type. Feeds may send additional fields.
PLAYER_PLAIN_FIELDS = (
    "id bigint, web_name string, team bigint, element_type bigint, now_cost bigint, cost_change_event bigint,"
    " cost_change_start bigint, transfers_in_event bigint, transfers_out_event bigint, total_points bigint,"
    " event_points bigint, minutes bigint, starts bigint, status string, news string,"
    " chance_of_playing_next_round bigint, penalties_order bigint, corners_and_indirect_freekicks_order bigint,"
    " direct_freekicks_order bigint"
)
PLAYER_FIELDS = ", ".join(
    [PLAYER_PLAIN_FIELDS, *(f"{name} string" for name in NUMERIC_STRING_FIELDS)]
)
TEAM_FIELDS = "id bigint, name string, short_name string, strength bigint"
GAMEWEEK_FIELDS = "id bigint, name string, deadline_time string, finished boolean, is_current boolean, is_next boolean"
FIXTURE_FIELDS = (
    "id bigint, event bigint, kickoff_time string, home bigint, away bigint, finished boolean,"
    " score struct<home: bigint, away: bigint>, stats array<struct<name: string, value: bigint>>"
)
ENTRY_FIELDS = "name string, profile struct<segment: string, tags: array<string>>"
HISTORY_FIELDS = "event bigint, points bigint, event_transfers_cost bigint, value bigint, bank bigint"
PICK_FIELDS = "element bigint, slot bigint, multiplier bigint"
TRANSFER_FIELDS = (
    "event bigint, element_in bigint, element_out bigint, element_in_cost bigint, element_out_cost bigint,"
    " time string"
)

SNAPSHOT_TIME_FIELDS = "snapshot_date date, snapshot_ts timestamp"
SCHEMAS = {
    "feed_payloads": "feed string, snapshot_ts timestamp, league_id bigint, entry_id string, payload string",
    "player_snapshots": f"league_id bigint, {SNAPSHOT_TIME_FIELDS}, {PLAYER_FIELDS}",
    "team_snapshots": f"league_id bigint, {SNAPSHOT_TIME_FIELDS}, {TEAM_FIELDS}",
    "gameweek_snapshots": f"{SNAPSHOT_TIME_FIELDS}, {GAMEWEEK_FIELDS}",
    "fixture_snapshots": f"league_id bigint, {SNAPSHOT_TIME_FIELDS}, {FIXTURE_FIELDS}",
    "entry_snapshots": f"entry_id string, {SNAPSHOT_TIME_FIELDS}, {ENTRY_FIELDS}",
    "history_snapshots": f"entry_id string, {SNAPSHOT_TIME_FIELDS}, {HISTORY_FIELDS}",
    "pick_snapshots": f"entry_id string, {SNAPSHOT_TIME_FIELDS}, event bigint, active_chip string, {PICK_FIELDS}",
    "transfer_snapshots": f"entry_id string, {SNAPSHOT_TIME_FIELDS}, {TRANSFER_FIELDS}",
    "element_types": "id bigint, singular_name_short string",
    "roster": "web_name string, role string",
    "season_player_snapshots": (
        f"league_id bigint, {SNAPSHOT_TIME_FIELDS}, id bigint, code bigint, web_name string, team bigint, element_type bigint,"
        " now_cost bigint, total_points bigint, minutes bigint, selected_by_percent string"
    ),
    "season_gameweek_snapshots": f"{SNAPSHOT_TIME_FIELDS}, {GAMEWEEK_FIELDS}",
}

# Deduplication keys within a snapshot date. Transfers have no ID, so every column is part of the key.
DAILY_KEYS = {
    "player_snapshots": ("id",),
    "team_snapshots": ("id",),
    "gameweek_snapshots": ("id",),
    "fixture_snapshots": ("id",),
    "entry_snapshots": ("entry_id",),
    "history_snapshots": ("entry_id", "event"),
    "pick_snapshots": ("entry_id", "slot"),
    "transfer_snapshots": (
        "entry_id",
        "snapshot_ts",
        "event",
        "element_in",
        "element_out",
        "element_in_cost",
        "element_out_cost",
        "time",
    ),
}
SNAPSHOT_TABLES = tuple(DAILY_KEYS)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the file or directory `<data_dir>/<name>.parquet`."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_existing_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Return the named tables that exist in `data_dir`, keyed by name."""
    existing_files = filesystem.list_dir(spark, data_dir)
    return {
        name: read_table(spark, data_dir, name)
        for name in names
        if f"{name}.parquet" in existing_files
    }


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the table's schema, as a placeholder for a missing table."""
    return empty_dataframe(spark, SCHEMAS[name])


def read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read responses, repartitioned across all cores: high compression makes even small files costly to process."""
    return spread(read_table(spark, data_dir, "feed_payloads"))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source treats a plain path as a directory; a glob pattern also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
