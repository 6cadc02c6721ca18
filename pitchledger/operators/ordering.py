"""Ranks and running aggregates over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.operators.joins import lookup
from pitchledger.runtime import checkpoint


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: str, limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with the row number in `place`.

    Spark applies the limit within each input partition before the shuffle, so skewed groups shuffle few rows.
    """
    return (
        df.selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order}) AS place",
        )
        .filter(f"place <= {limit}")
        .withColumn("place", F.expr("bigint(place)"))
    )


def rank_by_score(df: DataFrame, keys: Sequence[str], score: str) -> DataFrame:
    """Add `place` (rank by descending `score`, with ties sharing a rank), `group_size` and `best_score`.

    The window runs over a histogram of the integer scores
    rather than over the individual rows.
    """
    df = checkpoint(df)
    partition_by = f"PARTITION BY {', '.join(keys)}"
    ranks = (
        df.groupBy(*keys, score)
        .agg(F.expr("count(*) AS tied"))
        .selectExpr(
            *keys,
            score,
            f"1 + sum(tied) OVER ({partition_by} ORDER BY {score} DESC) - tied AS place",
            f"sum(tied) OVER ({partition_by}) AS group_size",
            f"max({score}) OVER ({partition_by}) AS best_score",
        )
    )
    return lookup(df, ranks, [*keys, score])


def add_global_row_number(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Number all rows from 1 in ascending `order`.

    Each range partition of the sort numbers its own rows; the driver collects only one summary row per partition.
    """
    sorted_df = checkpoint(
        df.orderBy(*order).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        )
    )
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets = [0] * (max((stats[0] for stats in partition_stats), default=0) + 1)
    next_row_number = 1
    for partition_id, first_id, n_rows in sorted(partition_stats):
        offsets[partition_id] = next_row_number - first_id
        next_row_number += n_rows
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    return sorted_df.selectExpr(
        f"_serial + {offset_expr} AS {name}", "* EXCEPT (_range, _serial)"
    )


def add_running_extreme(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: str,
    value: str,
    name: str,
    backwards: bool = False,
) -> DataFrame:
    """Add column `name` with the maximum `value` over the group's preceding rows in `order`.

    With `backwards`, use the minimum over the following rows instead. `block` is an expression that must be
    non-decreasing along `order`. It splits each group into blocks that are scanned by separate tasks, each
    seeded with the running extreme of the blocks before it in scan order.
    """
    agg_fn, combine_fn, direction = (
        ("min", "least", "DESC") if backwards else ("max", "greatest", "ASC")
    )
    partition_cols = ", ".join(keys)
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    blocked_df = checkpoint(df).selectExpr(
        "*", f"{block} AS _block", f"{value} AS _value"
    )
    block_seeds = (
        blocked_df.groupBy(*keys, "_block")
        .agg(F.expr(f"{agg_fn}(_value) AS _value"))
        .selectExpr(
            *keys,
            "_block",
            f"{agg_fn}(_value) OVER (PARTITION BY {partition_cols} ORDER BY _block {direction} {preceding_frame}) AS _carried",
        )
        .filter("_carried IS NOT NULL")
    )
    order_by = ", ".join(f"{column} {direction}" for column in order)
    within_block_expr = f"{agg_fn}(_value) OVER (PARTITION BY {partition_cols}, _block ORDER BY {order_by} {preceding_frame})"
    return blocked_df.join(block_seeds, [*keys, "_block"], "left").selectExpr(
        "* EXCEPT (_block, _value, _carried)",
        f"{combine_fn}({within_block_expr}, _carried) AS {name}",
    )
