"""Operators for selecting the latest state from daily full-snapshot tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.operators.joins import lookup
from pitchledger.runtime import checkpoint


def get_max_snapshot_date(snapshots: DataFrame) -> DataFrame:
    """Return one row with the maximum `snapshot_date`, which is null if the table is empty."""
    return snapshots.selectExpr("max(snapshot_date) AS snapshot_date")


def on_newest_day(df: DataFrame, of: DataFrame | None = None) -> DataFrame:
    """Filter `df` to the latest snapshot date in `of`, which defaults to `df` itself.

    Pass the source table as `of` to avoid recomputing a derived DataFrame just to find the date.
    """
    return df.filter(
        F.col("snapshot_date")
        == get_max_snapshot_date(df if of is None else of).scalar()
    )


def get_latest_rows_per_key(snapshots: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows from each key's latest snapshot date.

    Uses an aggregate and a semi join instead of a window, so no task has to hold all rows of a key. The latest
    dates are checkpointed first: if they are small enough to broadcast, the history is filtered without a shuffle.
    """
    latest_dates = checkpoint(
        snapshots.groupBy(*keys).agg(F.expr("max(snapshot_date) AS snapshot_date"))
    )
    return lookup(snapshots, latest_dates, [*keys, "snapshot_date"], "left_semi")


def get_latest_values(
    snapshots: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per key with the latest values of `columns`, including nulls. Assumes one row per key per day."""
    return snapshots.groupBy(*keys).agg(
        *(F.expr(f"max_by({name}, snapshot_date) AS {name}") for name in columns)
    )
