"""Rankings of entries, overall and within private groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.entities import get_latest_gameweek_results
from pitchledger.functions.market import tenths_to_millions
from pitchledger.operators.ordering import rank_by_score
from pitchledger.operators.snapshots import get_latest_values
from pitchledger.operators.trends import TimeSeriesWindow

ENTRY_GAMEWEEK_SERIES = TimeSeriesWindow("entry_id", "gameweek")


def entry_standings(history: DataFrame) -> DataFrame:
    """Rank entries by cumulative points after each gameweek, including rank change and squad value."""
    totals = get_latest_gameweek_results(history).withColumn(
        "total_points", F.expr(ENTRY_GAMEWEEK_SERIES.so_far("sum(net_points)"))
    )
    return rank_by_score(totals, ["gameweek"], "total_points").selectExpr(
        "entry_id",
        "gameweek",
        "net_points",
        "total_points",
        "place",
        f"if({ENTRY_GAMEWEEK_SERIES.change('gameweek')} = 1, -{ENTRY_GAMEWEEK_SERIES.change('place')}, NULL) AS places_gained",
        f"{tenths_to_millions('value')} AS value_m",
        f"{tenths_to_millions('bank')} AS bank_m",
    )


def tag_group_standings(entries: DataFrame, history: DataFrame) -> DataFrame:
    """Rank entries by total points within each tag, using the tags from their latest profile."""
    tags = get_latest_values(
        entries.select("entry_id", "snapshot_date", "profile.tags"),
        ["entry_id"],
        ["tags"],
    )
    totals = (
        get_latest_gameweek_results(history)
        .groupBy("entry_id")
        .agg(F.expr("sum(net_points) AS total_points"))
    )
    members = tags.join(totals, "entry_id").selectExpr(
        "explode(array_distinct(array_compact(tags))) AS tag",
        "entry_id",
        "total_points",
    )
    return rank_by_score(members, ["tag"], "total_points").selectExpr(
        "tag",
        "entry_id",
        "total_points",
        "place",
        "best_score - total_points AS points_behind",
        "group_size",
    )
