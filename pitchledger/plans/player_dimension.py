"""A Type 2 slowly changing dimension (SCD) that tracks each player's name, club and position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchledger.entities import player_days
from pitchledger.operators.trends import TimeSeriesWindow
from pitchledger.runtime import checkpoint_and_aggregate
from pitchledger.sources.folders import PartitionedParquetTable

TRACKED_ATTRIBUTES = ("web_name", "team", "element_type")
# Partition for current versions. Sorts after every YYYY-MM partition value.
OPEN_PARTITION = "open"
VERSION_SCHEMA = (
    "player_id bigint, version bigint, web_name string, team bigint, element_type bigint, valid_from date,"
    " valid_to date, n_snapshots bigint, days array<date>"
)


def assign_versions(
    daily_df: DataFrame, keys: Sequence[str], start_version: str = "1"
) -> DataFrame:
    """Add a per-key `version` that starts at `start_version` and increments when a tracked attribute changes."""
    window = TimeSeriesWindow(", ".join(keys))
    attributes = f"struct({', '.join(TRACKED_ATTRIBUTES)})"
    return (
        daily_df.withColumn(
            "changed",
            F.expr(f"{attributes} IS DISTINCT FROM {window.previous(attributes)}"),
        )
        .withColumn(
            "version",
            F.expr(f"{start_version} - 1 + {window.so_far('sum(int(changed))')}"),
        )
        .drop("changed")
    )


def collapse_versions(versioned_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate to one row per version, keeping `days` so late-arriving data can split it without the daily history."""
    return (
        versioned_df.groupBy(*keys, "version", *TRACKED_ATTRIBUTES)
        .agg(F.expr("sort_array(collect_list(snapshot_date)) AS days"))
        .selectExpr("*", "days[0] AS valid_from", "bigint(size(days)) AS n_snapshots")
        .withColumn(
            "valid_to",
            F.expr(
                TimeSeriesWindow(", ".join(keys), "version").following("valid_from")
            ),
        )
    )


def merge_versions(versions: DataFrame, players: DataFrame) -> DataFrame:
    """Recompute versions for the incoming `players` from their snapshots and the affected stored `versions`."""
    incoming_df = player_days(players, *TRACKED_ATTRIBUTES)
    existing_df = versions.join(
        players.selectExpr("id AS player_id").distinct(), "player_id", "left_semi"
    ).selectExpr(
        "player_id",
        "explode(days) AS snapshot_date",
        *TRACKED_ATTRIBUTES,
        "version AS stored_as",
    )
    dedup_window = TimeSeriesWindow("player_id", "snapshot_date, stored_as NULLS LAST")
    daily_df = (
        existing_df.unionByName(incoming_df, allowMissingColumns=True)
        .withColumn("day_before", F.expr(dedup_window.previous("snapshot_date")))
        .filter("snapshot_date IS DISTINCT FROM day_before")
    )
    versioned_df = assign_versions(
        daily_df,
        ["player_id"],
        "coalesce(min(stored_as) OVER (PARTITION BY player_id), 1)",
    )
    closed_in = F.expr(f"coalesce(left(string(valid_to), 7), '{OPEN_PARTITION}')")
    return collapse_versions(versioned_df, ["player_id"]).withColumn(
        "closed_in", closed_in
    )


class PlayerDimension:
    """The dimension table stored under `path`, partitioned by the month in which each version closed."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = PartitionedParquetTable(
            spark, path, f"{VERSION_SCHEMA}, closed_in string", "closed_in"
        )

    def read(self, *, with_days: bool = False) -> DataFrame:
        """Return all versions. `valid_to` is exclusive, and null for a player's current version."""
        versions = self._table.read().drop("closed_in")
        return versions if with_days else versions.drop("days")

    def merge(self, players: DataFrame) -> None:
        """Merge snapshots dated before, within or after the stored versions, ignoring those already stored.

        Partitions for months before the earliest incoming snapshot are neither read nor rewritten.
        """
        self._table.recover()
        (earliest_month,) = players.selectExpr(
            "left(string(min(snapshot_date)), 7)"
        ).first()
        if earliest_month:
            affected_partitions = [
                month
                for month in self._table.stored_partitions()
                if month >= earliest_month
            ]
            versions, output_partitions = self._versions(
                self._table.read(affected_partitions), players
            )
            self._table.upsert(
                versions, ["player_id"], {*affected_partitions, *output_partitions}
            )

    def rebuild(self, players: DataFrame) -> None:
        """Rebuild the dimension from the full snapshot history in `players`."""
        self._table.recover()
        versions, output_partitions = self._versions(self._table.read([]), players)
        self._table.update(
            {*output_partitions, *self._table.stored_partitions()}, lambda _: versions
        )

    @staticmethod
    def _versions(
        existing_df: DataFrame, players: DataFrame
    ) -> tuple[DataFrame, list[str]]:
        return checkpoint_and_aggregate(
            merge_versions(existing_df, players), "collect_set(closed_in)"
        )
