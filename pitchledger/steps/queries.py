"""Queries that each run one pipeline step on a directory of input tables, listed in daily execution order."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pitchledger.entities import player_days
from pitchledger.functions import market
from pitchledger.functions.parsing import to_utc_date
from pitchledger.ingest import backfill, captures, records, tables
from pitchledger.operators import nested
from pitchledger.operators.evolution import conform_to_schema, union_all
from pitchledger.operators.snapshots import get_max_snapshot_date, on_newest_day
from pitchledger.operators.trends import trend_columns
from pitchledger.plans import gold, refresh, silver, warehouse
from pitchledger.runtime import new_scratch_path
from pitchledger.sources.catalog import Namespace
from pitchledger.sources.folders import EvolvingSnapshotTable
from pitchledger.sources.tables import NUMERIC_STRING_FIELDS, read_payloads, read_table


def _read_players(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "player_snapshots").selectExpr(
        "id", "snapshot_date", *columns
    )


def _read_daily_captures(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return captures.get_daily_captures(
        captures.check_payloads(read_payloads(spark, data_dir)), feed
    )


def _compute_trend(
    spark: SparkSession, data_dir: str, measure: str, trend_name: str
) -> DataFrame:
    player_days_df = player_days(
        read_table(spark, data_dir, "player_snapshots"), measure
    )
    return player_days_df.selectExpr(
        "*", f"{trend_columns()[trend_name]} AS {trend_name}"
    )


def _run_view_fragment(build_sql: Callable[..., str], *dfs: DataFrame) -> DataFrame:
    dfs_by_name = {f"input_{index}": df for index, df in enumerate(dfs)}
    return dfs[0].sparkSession.sql(
        build_sql(*(f"{{{name}}}" for name in dfs_by_name)), **dfs_by_name
    )


def scan_json_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each response and return its status and record count."""
    return captures.check_payloads(read_payloads(spark, data_dir)).select(
        *captures.CAPTURE_KEY, "status", "n_records"
    )


def derive_snapshot_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the UTC partition date of each response."""
    payloads_df = read_table(spark, data_dir, "feed_payloads")
    return payloads_df.selectExpr(
        *captures.CAPTURE_KEY, f"{to_utc_date('snapshot_ts')} AS snapshot_date"
    )


def drop_empty_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the capture keys of the valid, non-empty responses from entry-level feeds."""
    checked_df = captures.check_payloads(read_payloads(spark, data_dir))
    return union_all(
        captures.filter_valid_captures(checked_df, table.feed).selectExpr(
            f"'{table.feed}' AS feed", *captures.CAPTURE_KEY[1:]
        )
        for table in tables.DAILY_TABLES
        if table.scope == tables.ENTRY_SCOPE
    )


def explode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the daily transfer logs into one row per record, with its position in the log and transfer time."""
    logs_df = _read_daily_captures(spark, data_dir, "transfers")
    exploded_df = records.explode_records(
        logs_df, tables.TRANSFERS.records("struct<time: string>")
    )
    return exploded_df.select(*tables.ENTRY_SCOPE, "record_no", "record.time")


def stamp_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily fixtures with the timestamp of the run that captured them."""
    fixtures_df = tables.FIXTURES.rows(
        _read_daily_captures(spark, data_dir, "fixtures")
    )
    return fixtures_df.select("league_id", "snapshot_date", "id", "snapshot_ts")


def inherit_parent_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily picks with the entry, gameweek and chip of their parent response."""
    picks_df = tables.PICKS.rows(_read_daily_captures(spark, data_dir, "picks"))
    return picks_df.select("snapshot_date", "slot", "entry_id", "event", "active_chip")


def flatten_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each entry's profile struct into top-level columns."""
    return nested.flatten_structs(read_table(spark, data_dir, "entry_snapshots"), "_")


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the players' numeric string fields to numbers. Invalid values become null."""
    return tables.coerce_numeric(
        _read_players(spark, data_dir, *NUMERIC_STRING_FIELDS), NUMERIC_STRING_FIELDS
    )


def scale_tenths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return player prices and price changes in both tenths of a million and millions."""
    return tables.scale_tenths(
        _read_players(spark, data_dir, *tables.PLAYERS.money), tables.PLAYERS.money
    )


def net_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's transfers in, transfers out and net transfers for the current gameweek."""
    return backfill.add_net_transfers(
        _read_players(spark, data_dir, "transfers_in_event", "transfers_out_event")
    )


def lookup_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join players to their team names from the same snapshot date."""
    return backfill.lookup_team(
        _read_players(spark, data_dir, "team"),
        read_table(spark, data_dir, "team_snapshots"),
    )


def lookup_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join players to the short name of their position."""
    positions_df = read_table(spark, data_dir, "element_types")
    return backfill.lookup_position(
        _read_players(spark, data_dir, "element_type"), positions_df
    )


def attach_current_gameweek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join players to the gameweek that was current on their snapshot date."""
    gameweeks_df = read_table(spark, data_dir, "gameweek_snapshots")
    return backfill.attach_current_gameweek(
        _read_players(spark, data_dir), gameweeks_df
    )


def write_snapshot_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write teams partitioned by date, overwrite the latest partition, and read the table back."""
    teams_df = read_table(spark, data_dir, "team_snapshots")
    table = EvolvingSnapshotTable(spark, new_scratch_path(spark, "teams"))
    table.overwrite(teams_df)
    table.overwrite(on_newest_day(teams_df))
    return conform_to_schema(table.read(), teams_df.schema)


def scan_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the gameweek results, restoring the date from the partition directory names."""
    history_df = read_table(spark, data_dir, "history_snapshots")
    table = EvolvingSnapshotTable(spark, new_scratch_path(spark, "history"))
    table.append(history_df)
    return conform_to_schema(table.read(), history_df.schema)


def stringify_complex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each entry's profile struct to a JSON string."""
    return nested.stringify_complex(read_table(spark, data_dir, "entry_snapshots"))


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the picks to a catalog table in a new scratch namespace and read them back."""
    picks_df = read_table(spark, data_dir, "pick_snapshots")
    namespace = Namespace.scratch(spark)
    namespace.replace_table("picks", picks_df)
    return namespace.read("picks").select(*picks_df.columns)


def project_player_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the silver table's player columns, aliased to their analyst-facing names."""
    daily_tables = backfill.read_daily_tables(
        spark, data_dir, "player_snapshots", "team_snapshots", "element_types"
    )
    return silver.project_player_columns(daily_tables["player_daily"])


def project_transfer_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the silver table's transfer columns, aliased to their analyst-facing names."""
    return silver.silver_transfers(
        backfill.read_daily_tables(spark, data_dir, "transfer_snapshots")[
            "my_transfers"
        ]
    )


def ownership_pct_prev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ownership and its value in the player's previous snapshot."""
    return _compute_trend(spark, data_dir, "ownership_pct", "ownership_pct_prev")


def ownership_chg_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ownership and its change since the previous snapshot."""
    return _compute_trend(spark, data_dir, "ownership_pct", "ownership_chg_1d")


def ownership_chg_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ownership and its change over three snapshots."""
    return _compute_trend(spark, data_dir, "ownership_pct", "ownership_chg_3d")


def ownership_chg_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ownership and its change over seven snapshots."""
    return _compute_trend(spark, data_dir, "ownership_pct", "ownership_chg_7d")


def price_chg_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price and its change since the previous snapshot."""
    return _compute_trend(spark, data_dir, "price_m", "price_chg_1d")


def price_chg_since_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price and its change since the player's first snapshot."""
    return _compute_trend(spark, data_dir, "price_m", "price_chg_since_start")


def points_per_million(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points, price and points per million for each player and day."""
    player_days_df = player_days(
        read_table(spark, data_dir, "player_snapshots"), "total_points", "price_m"
    )
    return player_days_df.selectExpr(
        "*",
        f"{market.points_per_million('total_points', 'price_m')} AS points_per_million",
    )


def transfer_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net transfers per owner for each player and day."""
    return player_days(
        read_table(spark, data_dir, "player_snapshots"), "transfer_pressure"
    )


def max_snapshot_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot date, which is the one shown on the dashboard."""
    return get_max_snapshot_date(read_table(spark, data_dir, "player_snapshots"))


def filter_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player rows from the latest snapshot date."""
    return _run_view_fragment(
        gold.newest_rows, _read_players(spark, data_dir, "web_name")
    )


def filter_min_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player rows that meet the value view's threshold for minutes played."""
    return _run_view_fragment(
        partial(gold.having_played, minutes=market.REGULAR_PLAYER_MIN_MINUTES),
        _read_players(spark, data_dir, "minutes"),
    )


def anti_join_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player rows whose name is not on the roster."""
    return _run_view_fragment(
        gold.off_roster,
        _read_players(spark, data_dir, "web_name"),
        read_table(spark, data_dir, "roster"),
    )


def inner_join_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player rows whose name is on the roster, with their role."""
    return _run_view_fragment(
        gold.on_roster,
        _read_players(spark, data_dir, "web_name"),
        read_table(spark, data_dir, "roster"),
    )


def distinct_player_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's distinct names across all snapshots."""
    return _run_view_fragment(
        gold.known_names, _read_players(spark, data_dir, "web_name")
    )


def resolve_transfer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join transfers to the names of the players sold and bought."""
    players_df = _read_players(spark, data_dir, "web_name")
    return _run_view_fragment(
        gold.with_player_names, project_transfer_columns(spark, data_dir), players_df
    )


def sort_transfer_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort transfers by gameweek in descending order."""
    transfers_df = project_transfer_columns(spark, data_dir)
    return _run_view_fragment(
        partial(gold.newest_gameweek_first, columns=transfers_df.columns), transfers_df
    )


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard views available from player and transfer data, and return their row counts."""
    source_tables = (
        "player_snapshots",
        "transfer_snapshots",
        "team_snapshots",
        "element_types",
    )
    daily_tables = backfill.read_daily_tables(spark, data_dir, *source_tables)
    roster_df = read_table(spark, data_dir, "roster")
    objects_df = warehouse.rebuild_warehouse(
        daily_tables, roster_df, Namespace.scratch(spark)
    ).objects()
    return objects_df.filter("object_type = 'view' AND state = 'built'").select(
        "object_name", "n_rows"
    )


def skip_missing_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which objects the load job builds and skips when only transfers have been captured."""
    daily_tables = backfill.read_daily_tables(spark, data_dir, "transfer_snapshots")
    report = warehouse.rebuild_warehouse(
        daily_tables, read_table(spark, data_dir, "roster"), Namespace.scratch(spark)
    )
    return report.objects().drop("object_type")


def refresh_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily refresh and return the row count of each bronze table."""
    payloads_df = read_payloads(spark, data_dir)
    roster_df = read_table(spark, data_dir, "roster")
    report = refresh.daily_refresh(
        payloads_df,
        roster_df,
        new_scratch_path(spark, "snapshots"),
        Namespace.scratch(spark),
    )
    return warehouse.bronze_summary(
        report.namespace, report.built.intersection(warehouse.BRONZE_TABLES.values())
    )
