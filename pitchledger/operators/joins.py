"""Joins for heavily skewed keys, such as a player owned by most entries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.functions.parsing import to_utc_date


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    where: str = "true",
) -> DataFrame:
    """Join `table` to `df` using null-safe equality on the join keys `on`, plus the condition `where`.

    Adaptive query execution broadcasts `table` if it is small at runtime, and otherwise splits skewed partitions.
    It only does so when both shuffles belong to the join, so a plain join to a table that was just grouped by
    the same key stays skewed. The null-safe comparison forces the join to use its own shuffles.
    """
    key_aliases = {
        key: f"_lookup_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    condition = " AND ".join(
        [*(f"{key} <=> {alias}" for key, alias in key_aliases.items()), f"({where})"]
    )
    return df.join(table.withColumnsRenamed(key_aliases), F.expr(condition), how).drop(
        *key_aliases.values()
    )


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    key: str,
    timestamp_col: str,
    order: Sequence[str],
) -> DataFrame:
    """Join each row of `df` to the `history` row in effect for its `key` at `timestamp_col`.

    The first column of `order` is the valid-from timestamp; the rest break ties, preferring the greatest value.
    `history` is a daily series. It is first aligned to the requested days, so each row is compared with only
    the one or two history rows for its own day, regardless of history length or key skew.
    """
    valid_from = order[0]
    columns = [
        *order,
        *(name for name in history.columns if name != key and name not in order),
    ]
    dated_df = df.selectExpr("*", f"{to_utc_date(timestamp_col)} AS _day")
    changes = history.selectExpr(
        key,
        f"{to_utc_date(valid_from)} AS _day",
        f"struct({', '.join(columns)}) AS _row",
    )
    timeline = changes.unionByName(
        dated_df.select(key, "_day").distinct(), allowMissingColumns=True
    )
    # A requested day sorts before that day's history rows, so it is forward-filled with the start-of-day row.
    running_window = (
        f"OVER (PARTITION BY {key} ORDER BY _day, _row ROWS UNBOUNDED PRECEDING)"
    )
    intervals = (
        timeline.selectExpr(
            key,
            "_day",
            f"last(_row, true) {running_window} AS _held",
            f"max(if(_row IS NULL, _day, NULL)) {running_window} AS _asked",
        )
        .filter("_asked = _day AND _held IS NOT NULL")
        .select(key, "_day", "_held.*")
        .selectExpr(
            "*",
            f"lead({valid_from}) OVER (PARTITION BY {key}, _day ORDER BY {', '.join(order)}) AS _until",
        )
    )
    in_interval = f"{valid_from} <= {timestamp_col} AND (_until IS NULL OR {timestamp_col} < _until)"
    return lookup(dated_df, intervals, [key, "_day"], where=in_interval).drop(
        "_day", "_until"
    )


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], n_buckets: str, salt_by: str
) -> DataFrame:
    """Inner join with salting, to distribute high fan-out output evenly across tasks.

    Right rows are hashed on `salt_by` into `n_buckets` salt buckets, and each left row is replicated to every
    bucket. `n_buckets` is an expression that both sides can evaluate, with one value per join key.
    """
    replicated = left.selectExpr(
        "*", f"explode(sequence(0L, bigint({n_buckets}) - 1)) AS _tile"
    )
    salted = right.selectExpr(
        "*", f"pmod(xxhash64({salt_by}), bigint({n_buckets})) AS _tile"
    )
    return replicated.join(salted.hint("merge"), [*on, "_tile"]).drop("_tile")
