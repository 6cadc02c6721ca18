"""A persisted table of ownership and price trends that merges new and late-arriving snapshots incrementally."""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchledger.entities import player_days
from pitchledger.operators.evolution import union_all
from pitchledger.operators.trends import (
    OWNERSHIP_LAGS,
    PLAYER_WINDOW,
    add_trends,
    trend_columns,
)
from pitchledger.runtime import checkpoint, checkpoint_and_aggregate
from pitchledger.sources.folders import PartitionedParquetTable

KEY = ("player_id", "snapshot_date")
MEASURES = ("price_m", "ownership_pct")
VALUES = (*MEASURES, *trend_columns())
SCHEMA = f"player_id bigint, {', '.join(f'{name} double' for name in VALUES)}, was_first boolean, snapshot_date date"
MAX_LAG = max(OWNERSHIP_LAGS)
# For nearly every player, this many date partitions contain enough snapshots for the longest lag.
LOOKBACK_DAYS = 2 * MAX_LAG


def _with_trends(daily_df: DataFrame) -> DataFrame:
    return add_trends(daily_df).withColumn(
        "was_first", F.expr(f"{PLAYER_WINDOW.previous('snapshot_date')} IS NULL")
    )


def compute_trend_changes(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the rows that merging `incoming_df` inserts or updates in `existing_df`, labelled with an `action`.

    For dates before a player's earliest incoming row, `existing_df` only needs the first row and the last few.
    """
    values_expr = f"struct({', '.join(VALUES)})"
    affected_df = existing_df.join(
        incoming_df.select("player_id").distinct(), "player_id", "left_semi"
    )
    combined_df = affected_df.selectExpr(*KEY, f"{values_expr} AS before").unionByName(
        incoming_df.selectExpr(*KEY, f"struct({', '.join(MEASURES)}) AS sent"),
        allowMissingColumns=True,
    )
    merged_df = (
        combined_df.repartition("player_id")
        .groupBy(*KEY)
        .agg(
            F.expr("first(before, true) AS before"), F.expr("first(sent, true) AS sent")
        )
        .selectExpr(
            "*",
            *(
                f"if(sent IS NULL, before.{name}, sent.{name}) AS {name}"
                for name in MEASURES
            ),
        )
    )
    return (
        _with_trends(merged_df)
        .withColumn("arrivals_so_far", F.expr(PLAYER_WINDOW.so_far("count(sent)")))
        .filter(f"arrivals_so_far > 0 AND before IS DISTINCT FROM {values_expr}")
        .selectExpr(
            *KEY,
            *VALUES,
            "was_first",
            "if(before IS NULL, 'inserted', 'updated') AS action",
        )
    )


class TrendTable:
    """A table at `path` with one row per player and day, always equal to a full rebuild from all merged snapshots."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = PartitionedParquetTable(spark, path, SCHEMA)

    def read(self) -> DataFrame:
        """Read the stored trends."""
        return self._table.read().select(*KEY, *VALUES)

    def absorb(self, players: DataFrame) -> None:
        """Upsert player snapshots from any dates, or run the initial load if the table is empty."""
        self._table.recover()
        if self._table.stored_partitions():
            self.merge(players)
        else:
            self._table.overwrite(_with_trends(player_days(players, *MEASURES)))

    def merge(self, players: DataFrame) -> DataFrame:
        """Upsert player snapshots and return the changed rows. Only partitions with changes are rewritten."""
        self._table.recover()
        history_df = self._context(
            players, min(self._table.partitions_of(players), default="")
        )
        changes, changed_partitions = checkpoint_and_aggregate(
            compute_trend_changes(history_df, player_days(players, *MEASURES)),
            "collect_set(string(snapshot_date))",
        )
        self._table.upsert(changes.drop("action"), KEY, changed_partitions)
        return changes.drop("was_first")

    def _context(self, players: DataFrame, start_date: str) -> DataFrame:
        """Read the stored rows needed to recompute trends for `players` from `start_date` onwards.

        These are the recent partitions plus each player's first row. Other older rows are included only for new
        or returning players, so the shuffle size of a daily merge stays constant as the history grows.
        """
        partitions = self._table.stored_partitions()
        cutoff = bisect_left(partitions, start_date) - LOOKBACK_DAYS
        if cutoff <= 0:
            return self._table.read()
        older_df = self._table.read(partitions[:cutoff])
        recent_df = self._table.read(partitions[cutoff:])
        lookback_counts = (
            recent_df.filter(f"snapshot_date < '{start_date}'")
            .groupBy("player_id")
            .count()
        )
        incoming_ids = players.selectExpr("id AS player_id").distinct()
        sparse_history_ids = checkpoint(
            incoming_ids.join(
                lookback_counts.filter(f"count >= {MAX_LAG}"), "player_id", "left_anti"
            )
        )
        return union_all(
            [
                recent_df,
                older_df.filter("was_first"),
                older_df.join(sparse_history_ids, "player_id", "left_semi"),
            ]
        )
