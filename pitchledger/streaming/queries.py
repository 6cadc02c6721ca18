"""Streaming jobs that each process a directory of input tables into a new scratch directory, then stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchledger.operators.evolution import conform_to_schema
from pitchledger.runtime import new_scratch_path
from pitchledger.sources.tables import (
    PICK_FIELDS,
    SNAPSHOT_TIME_FIELDS,
    read_table,
    stream_table,
)
from pitchledger.streaming.captures import LivePicks, LivePlayers
from pitchledger.streaming.players import LivePlayerState, LiveRosterAlerts, LiveTrends
from pitchledger.streaming.transfers import (
    LiveLedger,
    LiveTransferWindows,
    LiveTransferSessions,
)


def stream_ingest_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily player table as bootstrap responses arrive, handling reruns and late data."""
    table = LivePlayers(spark, new_scratch_path(spark, "live-players"))
    output_schema = (
        f"league_id bigint, {SNAPSHOT_TIME_FIELDS}, id bigint, web_name string, team_short string, price_m double,"
        " selected_by_percent double"
    )
    players_df = conform_to_schema(
        table.catch_up(stream_table(spark, data_dir, "feed_payloads")), output_schema
    )
    return players_df.withColumnsRenamed(
        {"id": "player_id", "selected_by_percent": "ownership_pct"}
    )


def stream_ingest_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join incoming lineups to their run's gameweek, whether the picks or bootstrap response arrives first."""
    table = LivePicks(spark, new_scratch_path(spark, "live-picks"))
    output_schema = f"league_id bigint, entry_id string, snapshot_ts timestamp, event bigint, active_chip string, {PICK_FIELDS}"
    return conform_to_schema(
        table.catch_up(stream_table(spark, data_dir, "feed_payloads")), output_schema
    )


def stream_latest_player_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each player's latest state, handling late, duplicate and out-of-order snapshots."""
    table = LivePlayerState(spark, new_scratch_path(spark, "live-state"))
    return table.catch_up(stream_table(spark, data_dir, "player_snapshots"))


def stream_player_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the ownership and price trends incrementally as snapshots arrive."""
    table = LiveTrends(spark, new_scratch_path(spark, "live-trends"))
    return table.catch_up(stream_table(spark, data_dir, "player_snapshots"))


def stream_roster_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on price and availability changes of rostered players as snapshots arrive."""
    table = LiveRosterAlerts(
        spark,
        new_scratch_path(spark, "live-alerts"),
        read_table(spark, data_dir, "roster"),
    )
    return table.catch_up(stream_table(spark, data_dir, "player_snapshots"))


def stream_new_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated snapshots of the full transfer logs into a ledger with one row per transfer."""
    table = LiveLedger(spark, new_scratch_path(spark, "live-ledger"))
    return table.catch_up(stream_table(spark, data_dir, "transfer_snapshots"))


def stream_transfer_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each player's buys and sells in 24-hour sliding windows to detect emerging transfer trends."""
    table = LiveTransferWindows(spark, new_scratch_path(spark, "live-periods"))
    return table.catch_up(stream_table(spark, data_dir, "transfer_snapshots"))


def stream_transfer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each entry's transfers to distinguish one-off transfers from squad rebuilds."""
    table = LiveTransferSessions(spark, new_scratch_path(spark, "live-sessions"))
    return table.catch_up(stream_table(spark, data_dir, "transfer_snapshots"))
