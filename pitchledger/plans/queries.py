"""Warehouse jobs over a directory of input tables. Each writes to a new namespace and reads the result back."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pitchledger.ingest.backfill import (
    SNAPSHOT_TO_DAILY_TABLE,
    build_daily_tables,
    read_daily_tables,
)
from pitchledger.ingest.store import SnapshotStore
from pitchledger.ingest.tables import TRANSFERS
from pitchledger.operators.evolution import conform_to_schema, union_all
from pitchledger.operators.nested import flatten_structs, stringify_complex
from pitchledger.operators.snapshots import get_max_snapshot_date, on_newest_day
from pitchledger.plans import refresh, silver, warehouse
from pitchledger.plans.player_dimension import PlayerDimension
from pitchledger.plans.seasons import SeasonTables
from pitchledger.quality.names import resolve_roster_ids
from pitchledger.runtime import run_concurrently, empty_dataframe, new_scratch_path
from pitchledger.sources.catalog import Namespace
from pitchledger.sources.tables import (
    SNAPSHOT_TABLES,
    empty_table,
    read_payloads,
    read_existing_tables,
    read_table,
)

LEAGUE_SNAPSHOTS = (
    "player_snapshots",
    "team_snapshots",
    "gameweek_snapshots",
    "fixture_snapshots",
)
PLAYER_SOURCES = ("player_snapshots", "team_snapshots", "element_types")
ROSTER_PAGE_COLUMNS = (
    "view_name string, role string, player_id bigint, web_name string, team_short string, position string,"
    " price_m double, ownership_pct double, ownership_chg_1d double, ownership_chg_3d double,"
    " ownership_chg_7d double, net_transfers_event bigint"
)
MOVER_SUMMARY_SCHEMA = (
    "snapshot_date date, web_name string, price_m double, ownership_pct double, ownership_chg_1d double,"
    " ownership_chg_3d double, ownership_chg_7d double, net_transfers_event bigint, transfer_pressure double"
)


def _read_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_existing_tables(spark, data_dir, name).get(name) or empty_table(
        spark, name
    )


def _build_silver_players(spark: SparkSession, data_dir: str) -> DataFrame:
    daily_tables = build_daily_tables(
        {name: _read_or_empty(spark, data_dir, name) for name in PLAYER_SOURCES}
    )
    return silver.silver_players(daily_tables["player_daily"])


def _build_silver_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.silver_transfers(
        TRANSFERS.with_units(_read_or_empty(spark, data_dir, "transfer_snapshots"))
    )


def _materialize_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> Namespace:
    namespace = Namespace.scratch(spark)
    run_concurrently(
        spark,
        (partial(namespace.replace_table, name, df) for name, df in tables.items()),
    )
    return namespace


def _publish_and_read_view(
    spark: SparkSession, view: str, *sources: DataFrame
) -> DataFrame:
    _, source_names = warehouse.GOLD_VIEWS[view]
    namespace = _materialize_tables(
        spark, dict(zip(source_names, sources, strict=True))
    )
    warehouse.publish_view(view, namespace)
    return namespace.read(view)


def _rebuild_from_snapshots(
    spark: SparkSession, data_dir: str, table_names: tuple[str, ...]
) -> DataFrame:
    daily_tables = read_daily_tables(spark, data_dir, *table_names, "element_types")
    roster = read_existing_tables(spark, data_dir, "roster").get("roster")
    return warehouse.rebuild_warehouse(
        daily_tables, roster, Namespace.scratch(spark)
    ).objects()


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw payloads to dashboard views and return the latest movers."""
    payloads = read_payloads(spark, data_dir)
    roster = read_table(spark, data_dir, "roster")
    report = refresh.daily_refresh(
        payloads, roster, new_scratch_path(spark, "snapshots"), Namespace.scratch(spark)
    )
    empty_df = empty_dataframe(spark, MOVER_SUMMARY_SCHEMA)
    if "gold_movers" not in report.built:
        return empty_df
    return report.namespace.read("gold_movers").select(*empty_df.columns)


def rebuild_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all tables and views from the snapshot history and return their row counts."""
    return (
        _rebuild_from_snapshots(spark, data_dir, SNAPSHOT_TABLES)
        .filter("state = 'built'")
        .drop("state")
    )


def rebuild_without_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load job with no tracked entries and report which objects were built or skipped."""
    return _rebuild_from_snapshots(spark, data_dir, LEAGUE_SNAPSHOTS).drop(
        "object_type"
    )


def load_bronze_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the snapshot tables as daily partitions, load them into bronze tables, and summarize each."""
    store = SnapshotStore(spark, new_scratch_path(spark, "snapshots"))
    write_jobs = (
        partial(store.folders(table.name).append, read_table(spark, data_dir, source))
        for source, table in SNAPSHOT_TO_DAILY_TABLE.items()
    )
    run_concurrently(spark, write_jobs)
    namespace = Namespace.scratch(spark)
    return warehouse.bronze_summary(
        namespace, warehouse.load_bronze_tables(store, namespace)
    )


def stringify_nested_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fixtures in the bronze format, with `score` flattened into columns and `stats` serialized as JSON."""
    fixtures = read_table(spark, data_dir, "fixture_snapshots")
    return stringify_complex(
        flatten_structs(
            fixtures.select("id", "snapshot_date", "finished", "score", "stats"), "_"
        )
    )


def silver_player_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the core silver table: one row per player per day, with trends and points per million."""
    namespace = _materialize_tables(
        spark, {warehouse.SILVER_PLAYERS: _build_silver_players(spark, data_dir)}
    )
    return namespace.read(warehouse.SILVER_PLAYERS).selectExpr(
        *silver.SILVER_PLAYER_COLUMNS
    )


def silver_my_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize all captured transfers with analyst-friendly column names and prices in millions."""
    namespace = _materialize_tables(
        spark, {warehouse.SILVER_TRANSFERS: _build_silver_transfers(spark, data_dir)}
    )
    return namespace.read(warehouse.SILVER_TRANSFERS)


def gold_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest trends and transfer pressure for players who are not on the roster."""
    return _publish_and_read_view(
        spark,
        "gold_movers",
        _build_silver_players(spark, data_dir),
        _read_or_empty(spark, data_dir, "roster"),
    )


def gold_my_squad_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest snapshot of rostered players with their role and all trends."""
    roster = _read_or_empty(spark, data_dir, "roster")
    return _publish_and_read_view(
        spark, "gold_my_squad_latest", _build_silver_players(spark, data_dir), roster
    )


def gold_value_vs_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish points per million against ownership for regular players."""
    return _publish_and_read_view(
        spark, "gold_value_vs_ownership", _build_silver_players(spark, data_dir)
    )


def gold_my_transfer_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every captured transfer with player names and prices, latest gameweek first."""
    players = _read_or_empty(spark, data_dir, "player_snapshots").select(
        "id", "web_name"
    )
    return _publish_and_read_view(
        spark, "gold_my_transfer_log", _build_silver_transfers(spark, data_dir), players
    )


def roster_by_player_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the squad and movers views, matching the roster by player id to avoid name collisions."""
    roster = resolve_roster_ids(
        _read_or_empty(spark, data_dir, "player_snapshots"),
        _read_or_empty(spark, data_dir, "roster"),
    )
    daily_tables = read_daily_tables(spark, data_dir, *PLAYER_SOURCES)
    report = warehouse.rebuild_warehouse(daily_tables, roster, Namespace.scratch(spark))
    view_dfs = (
        conform_to_schema(
            report.namespace.read(view).selectExpr("*", f"'{view}' AS view_name"),
            ROSTER_PAGE_COLUMNS,
        )
        for view in report.built.intersection(["gold_my_squad_latest", "gold_movers"])
    )
    return union_all([empty_dataframe(spark, ROSTER_PAGE_COLUMNS), *view_dfs])


def player_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the SCD Type 2 player dimension, then merge the latest snapshot as a daily run would."""
    players = read_table(spark, data_dir, "player_snapshots")
    dimension = PlayerDimension(spark, new_scratch_path(spark, "player-dimension"))
    dimension.rebuild(
        players.filter(players.snapshot_date < get_max_snapshot_date(players).scalar())
    )
    dimension.merge(on_newest_day(players))
    return dimension.read()


def season_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store trends and player versions per season, so a reused id does not inherit an earlier season's history."""
    seasons = SeasonTables(spark, new_scratch_path(spark, "seasons"))
    players = read_table(spark, data_dir, "season_player_snapshots")
    seasons.load(players, read_table(spark, data_dir, "season_gameweek_snapshots"))
    return seasons.read()
