"""Approximate aggregations using mergeable sketches whose size is independent of the input row count."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.entities import get_current_transfer_logs, player_days

# 2^13 registers give a standard error of about 1% and near-exact counts for small groups.
HLL_LOG2_REGISTERS = 13
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
OWNERSHIP_PERCENTILES = (25, 50, 90, 99)
# Tracking this many players bounds each count's error to 0.025% of the gameweek's transfers.
MAX_ITEMS_TRACKED = 10_000


def distinct_buyers(transfers: DataFrame) -> DataFrame:
    """Estimate the number of distinct entries that bought each player, per gameweek and per season.

    HyperLogLog ignores duplicates, so repeated log snapshots need no deduplication. Season estimates come from
    merging the gameweek sketches.
    """
    return (
        transfers.filter("element_in IS NOT NULL AND event IS NOT NULL")
        .groupBy(F.expr("element_in AS player_id"), "event")
        .agg(
            F.expr(
                f"hll_sketch_agg(xxhash64(entry_id), {HLL_LOG2_REGISTERS}) AS buyers"
            )
        )
        .selectExpr(
            "player_id",
            "buyers",
            "stack(2, 'gameweek', event, 'season', 0L) AS (scope, gameweek)",
        )
        .groupBy("player_id", "scope", "gameweek")
        .agg(F.expr("hll_sketch_estimate(hll_union_agg(buyers)) AS n_buyers"))
    )


def ownership_quantiles(players: DataFrame) -> DataFrame:
    """Estimate daily ownership quantiles per position, for use as low and high ownership thresholds."""
    fractions = ", ".join(
        f"{percentile / 100}D" for percentile in OWNERSHIP_PERCENTILES
    )
    return (
        player_days(players, "element_type", "ownership_pct")
        .dropna()
        .groupBy("snapshot_date", "element_type")
        .agg(
            F.expr("count(*) AS n_players"),
            F.expr(
                f"percentile_approx(ownership_pct, array({fractions}), {QUANTILE_ACCURACY}) AS quantiles"
            ),
        )
        .selectExpr(
            "* EXCEPT (quantiles)",
            *(
                f"quantiles[{index}] AS p{percentile}"
                for index, percentile in enumerate(OWNERSHIP_PERCENTILES)
            ),
        )
    )


def most_bought(transfers: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return the players whose estimated share of a gameweek's purchases is at least `min_share`.

    The default includes every player with a true share of 0.5% or more and none below 0.4%.
    """
    top_k = math.ceil(2 / min_share)
    return (
        get_current_transfer_logs(transfers)
        .filter("event IS NOT NULL AND element_in IS NOT NULL")
        .groupBy(F.expr("event AS gameweek"))
        .agg(
            F.expr("count(*) AS n_transfers"),
            F.expr(
                f"approx_top_k(element_in, {top_k}, {MAX_ITEMS_TRACKED}) AS leaders"
            ),
        )
        .selectExpr(
            "gameweek", "inline(leaders) AS (player_id, n_bought)", "n_transfers"
        )
        .filter(f"n_bought >= {min_share} * n_transfers")
    )
