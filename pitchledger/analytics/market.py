"""Player market analytics: ownership changes, undervalued players and price change signals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.entities import player_days
from pitchledger.functions.market import (
    COMPARISON_DECIMALS,
    REGULAR_PLAYER_MIN_MINUTES,
    TENTHS_PER_MILLION,
    tenths_to_millions,
)
from pitchledger.operators.joins import lookup
from pitchledger.operators.ordering import top_n_per_group
from pitchledger.operators.trends import PLAYER_WINDOW

PRESSURE_BAND_EDGES = (-0.2, -0.1, -0.05, 0.0, 0.05, 0.1, 0.2)
FRONTIER_SALT_BUCKETS = 64


def daily_top_movers(players: DataFrame, limit: int = 10) -> DataFrame:
    """Return the players with the largest ownership increases and decreases per position and snapshot date."""
    change_expr = (
        f"round({PLAYER_WINDOW.change('ownership_pct')}, {COMPARISON_DECIMALS})"
    )
    ownership_changes = (
        player_days(players, "element_type", "web_name", "ownership_pct")
        .withColumn("ownership_chg", F.expr(change_expr))
        .filter("ownership_chg != 0 AND element_type IS NOT NULL")
        .withColumn("direction", F.expr("if(ownership_chg > 0, 'up', 'down')"))
    )
    group_cols = ("snapshot_date", "element_type", "direction")
    top_movers = top_n_per_group(
        ownership_changes, group_cols, "abs(ownership_chg) DESC, player_id", limit
    )
    return top_movers.select(
        *group_cols, "place", "player_id", "web_name", "ownership_chg"
    )


def _pareto_frontier(points: DataFrame, partition_by: str) -> DataFrame:
    """Keep rows whose points per million exceed those of every row with lower ownership in their partition.

    Ownership values must be distinct within each partition.
    """
    lower_ownership_window = f"PARTITION BY {partition_by} ORDER BY ownership_pct ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        points.withColumn(
            "to_beat",
            F.expr(f"max(points_per_million) OVER ({lower_ownership_window})"),
        )
        .filter("to_beat IS NULL OR points_per_million > to_beat")
        .drop("to_beat")
    )


def differential_frontier(players: DataFrame) -> DataFrame:
    """Return the regular players on the Pareto frontier of high value and low ownership, per day and position.

    A point dominated within a salt bucket is also dominated across the whole position, so only the
    per-bucket frontiers need to be merged in a single task.
    """
    eligible_players = players.filter(
        f"minutes >= {REGULAR_PLAYER_MIN_MINUTES} AND total_points > 0 AND now_cost > 0 AND element_type IS NOT NULL"
    )
    # Use a single division of exact integers so that equal fractions produce identical doubles.
    value_expr = f"try_divide({TENTHS_PER_MILLION} * total_points, now_cost) AS points_per_million"
    candidates = (
        player_days(
            eligible_players,
            "element_type",
            "ownership_pct",
            "total_points",
            "now_cost",
        )
        .filter("ownership_pct IS NOT NULL")
        .selectExpr(
            "snapshot_date", "player_id", "element_type", "ownership_pct", value_expr
        )
    )
    points = candidates.groupBy("snapshot_date", "element_type", "ownership_pct").agg(
        F.expr("max(points_per_million) AS points_per_million")
    )
    partition_by = "snapshot_date, element_type"
    frontier = _pareto_frontier(
        _pareto_frontier(
            points,
            f"{partition_by}, pmod(hash(ownership_pct), {FRONTIER_SALT_BUCKETS})",
        ),
        partition_by,
    )
    return lookup(candidates, frontier, frontier.columns, "left_semi")


def price_change_events(players: DataFrame) -> DataFrame:
    """Return every price change with the transfer pressure from the previous snapshot."""
    lag = PLAYER_WINDOW.previous
    return (
        player_days(players.filter("now_cost > 0"), "now_cost", "transfer_pressure")
        .selectExpr(
            "*",
            f"{lag('now_cost')} AS old_cost",
            f"{lag('transfer_pressure')} AS pressure_before",
        )
        .filter("now_cost != old_cost")
        .selectExpr(
            "player_id",
            "snapshot_date",
            f"{tenths_to_millions('old_cost')} AS old_price_m",
            f"{tenths_to_millions('now_cost')} AS new_price_m",
            f"bigint(datediff(snapshot_date, {lag('snapshot_date')})) AS days_since_change",
            "pressure_before",
        )
    )


def pressure_calibration(players: DataFrame) -> DataFrame:
    """Compute next-day price rise and fall rates per transfer pressure band."""
    band_expr = " + ".join(
        f"bigint(pressure >= {edge}D)" for edge in PRESSURE_BAND_EDGES
    )
    lead = PLAYER_WINDOW.following
    return (
        player_days(players.filter("now_cost > 0"), "now_cost", "transfer_pressure")
        .selectExpr(
            "*",
            f"{lead('snapshot_date')} AS next_date",
            f"{lead('now_cost')} AS next_cost",
        )
        .filter("next_date = snapshot_date + 1 AND transfer_pressure IS NOT NULL")
        .withColumn(
            "pressure", F.expr(f"round(transfer_pressure, {COMPARISON_DECIMALS})")
        )
        .groupBy(F.expr(f"{band_expr} AS band"))
        .agg(
            F.expr("count(*) AS n_cases"),
            F.expr("count_if(next_cost > now_cost) AS n_rises"),
            F.expr("count_if(next_cost < now_cost) AS n_falls"),
        )
        .selectExpr(
            "*", "n_rises / n_cases AS rise_rate", "n_falls / n_cases AS fall_rate"
        )
    )
