"""Load completeness checks: snapshot freshness and row counts per table and day."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.operators.evolution import union_all
from pitchledger.runtime import checkpoint
from pitchledger.sources.tables import DAILY_KEYS


def snapshot_freshness(snapshots: DataFrame, as_of: Sequence[date]) -> DataFrame:
    """Report the number of snapshot dates and whether the latest is at most a day old on each `as_of` date."""
    date_literals = ", ".join(f"DATE'{day.isoformat()}'" for day in as_of)
    date_stats = snapshots.selectExpr(
        "count(DISTINCT snapshot_date) AS n_snapshots",
        "min(snapshot_date) AS oldest",
        "max(snapshot_date) AS newest",
    )
    return date_stats.selectExpr(
        f"explode(array({date_literals})) AS as_of", "*"
    ).selectExpr("*", "coalesce(datediff(as_of, newest) <= 1, false) AS is_fresh")


def _count_rows_per_key(table_name: str, snapshots: DataFrame) -> DataFrame:
    return (
        snapshots.groupBy("snapshot_date", *DAILY_KEYS[table_name])
        .agg(F.expr("count(*) AS copies"))
        .selectExpr(f"'{table_name}' AS table_name", "snapshot_date", "copies")
    )


def load_audit(snapshots: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and duplicates per table for every calendar day in the tables' combined date range.

    A day is `missed` if no table has rows for it. A table is `absent` if only other tables do (a partial load).
    """
    counts = checkpoint(
        union_all(_count_rows_per_key(name, df) for name, df in snapshots.items())
        .groupBy("table_name", "snapshot_date")
        .agg(F.expr("sum(copies) AS n_rows"), F.expr("sum(copies - 1) AS n_repeated"))
    )
    date_spine = (
        counts.selectExpr(
            "explode(sequence(unix_date(min(snapshot_date)), unix_date(max(snapshot_date)))) AS day"
        )
        .selectExpr("date_from_unix_date(day) AS snapshot_date")
        .withColumn("table_name", F.explode(F.lit(list(snapshots))))
    )
    state_expr = """
        CASE WHEN n_rows > 0 THEN 'loaded'
             WHEN sum(n_rows) OVER (PARTITION BY snapshot_date) = 0 THEN 'missed' ELSE 'absent' END"""
    return (
        date_spine.join(counts, ["table_name", "snapshot_date"], "left")
        .fillna(0)
        .withColumn("state", F.expr(state_expr))
    )
