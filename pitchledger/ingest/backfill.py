"""Backfill daily tables from historical snapshot tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from pitchledger.entities import gameweek_days
from pitchledger.functions.market import net_transfers
from pitchledger.ingest import tables
from pitchledger.operators.joins import lookup
from pitchledger.sources.tables import empty_table, read_existing_tables

SNAPSHOT_TO_DAILY_TABLE = {
    "player_snapshots": tables.PLAYERS,
    "team_snapshots": tables.TEAMS,
    "gameweek_snapshots": tables.GAMEWEEKS,
    "fixture_snapshots": tables.FIXTURES,
    "entry_snapshots": tables.ENTRIES,
    "history_snapshots": tables.HISTORY,
    "pick_snapshots": tables.PICKS,
    "transfer_snapshots": tables.TRANSFERS,
}


def lookup_team(players: DataFrame, teams: DataFrame) -> DataFrame:
    """Add `team_name` and `team_short` from the same snapshot date; null if no team matches."""
    team_names = teams.selectExpr(
        "snapshot_date", "id AS team", "name AS team_name", "short_name AS team_short"
    )
    return lookup(players, team_names.distinct(), ["snapshot_date", "team"])


def lookup_position(players: DataFrame, element_types: DataFrame) -> DataFrame:
    """Add the short name of the player's `position`; null if no position matches."""
    positions = element_types.selectExpr(
        "id AS element_type", "singular_name_short AS position"
    )
    return lookup(players, positions, "element_type")


def attach_current_gameweek(players: DataFrame, gameweeks: DataFrame) -> DataFrame:
    """Add `current_gw` for each snapshot date; null before the season starts."""
    return lookup(
        players,
        gameweek_days(gameweeks).withColumnRenamed("gameweek", "current_gw"),
        "snapshot_date",
    )


def add_net_transfers(players: DataFrame) -> DataFrame:
    """Add `net_transfers_event`. A missing count column defaults to 0, but null values propagate."""
    count_exprs = (
        name if name in players.columns else "0L"
        for name in ("transfers_in_event", "transfers_out_event")
    )
    return players.selectExpr(
        "*", f"{net_transfers(*count_exprs)} AS net_transfers_event"
    )


PLAYER_LOOKUPS = {
    "team_snapshots": lookup_team,
    "element_types": lookup_position,
    "gameweek_snapshots": attach_current_gameweek,
}


def build_daily_tables(snapshots: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build daily tables from the given snapshot tables, keyed by table name and preserving all rows.

    Players are enriched with all lookup columns, which are null if their lookup table is not provided.
    """
    daily_tables = {
        table.name: table.with_units(snapshots[source])
        for source, table in SNAPSHOT_TO_DAILY_TABLE.items()
        if source in snapshots
    }
    if tables.PLAYERS.name in daily_tables:
        players = add_net_transfers(daily_tables[tables.PLAYERS.name])
        for source, enrich in PLAYER_LOOKUPS.items():
            players = enrich(
                players,
                snapshots.get(source) or empty_table(players.sparkSession, source),
            )
        daily_tables[tables.PLAYERS.name] = players
    return daily_tables


def read_daily_tables(
    spark: SparkSession, data_dir: str, *sources: str
) -> dict[str, DataFrame]:
    """Read the `sources` that exist in `data_dir` and convert them with `build_daily_tables`."""
    return build_daily_tables(read_existing_tables(spark, data_dir, *sources))
