"""Lineup analytics across all entries: ownership, points, chip usage and transfer reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.analytics.players import gameweek_scores
from pitchledger.entities import (
    STARTING_SLOTS,
    get_current_transfer_logs,
    get_latest_gameweek_results,
    get_latest_lineups,
)
from pitchledger.operators.joins import lookup
from pitchledger.operators.snapshots import get_latest_rows_per_key

CAPTAIN_MULTIPLIER = 2


def effective_ownership(picks: DataFrame) -> DataFrame:
    """Compute owner, starter and captain counts and multiplier-weighted ownership per gameweek and player."""
    lineup_counts = picks.groupBy(F.expr("event AS gameweek")).agg(
        F.expr("count(DISTINCT entry_id) AS n_lineups")
    )
    ownership_counts = (
        get_latest_lineups(picks)
        .groupBy("gameweek", "player_id", "entry_id")
        .agg(
            F.expr("min(slot) AS first_slot"),
            F.expr("max(multiplier) AS top_multiplier"),
            F.expr("sum(multiplier) AS weight"),
        )
        .groupBy("gameweek", "player_id")
        .agg(
            F.expr("count(*) AS n_owners"),
            F.expr(f"count_if(first_slot <= {STARTING_SLOTS}) AS n_starting"),
            F.expr(f"count_if(top_multiplier >= {CAPTAIN_MULTIPLIER}) AS n_captains"),
            F.expr("coalesce(sum(weight), 0) AS weight"),
        )
    )
    return lookup(ownership_counts, lineup_counts, "gameweek").selectExpr(
        "* EXCEPT (weight, n_lineups)",
        "100 * n_owners / n_lineups AS owned_pct",
        "100 * weight / n_lineups AS effective_pct",
    )


def lineup_points(
    picks: DataFrame, players: DataFrame, gameweeks: DataFrame, history: DataFrame
) -> DataFrame:
    """Compute each lineup's total, captain and bench points from player snapshots and join the reported score."""
    reported_points = get_latest_gameweek_results(history).selectExpr(
        "entry_id", "gameweek", "points AS reported_points"
    )
    return (
        lookup(
            get_latest_lineups(picks),
            gameweek_scores(players, gameweeks),
            ["player_id", "gameweek"],
        )
        .selectExpr(
            "*", "coalesce(score, 0) AS scored", "coalesce(multiplier, 0) AS times"
        )
        .groupBy("entry_id", "gameweek")
        .agg(
            F.expr("sum(scored * times) AS points"),
            F.expr(
                f"sum(if(times >= {CAPTAIN_MULTIPLIER}, scored * times, 0)) AS captain_points"
            ),
            F.expr("sum(if(times = 0, scored, 0)) AS bench_points"),
            F.expr("count_if(score IS NULL) AS n_unknown"),
        )
        .join(reported_points, ["entry_id", "gameweek"], "left")
    )


def chip_usage(picks: DataFrame, history: DataFrame) -> DataFrame:
    """Count entries per gameweek and chip, and compare their mean reported points with entries that played no chip."""
    chips = picks.groupBy("entry_id", F.expr("event AS gameweek")).agg(
        F.expr("max(struct(snapshot_date, active_chip)).active_chip AS active_chip")
    )
    reported_points = get_latest_gameweek_results(history).select(
        "entry_id", "gameweek", "points"
    )
    return (
        chips.join(reported_points, ["entry_id", "gameweek"], "left")
        .groupBy("gameweek", "active_chip")
        .agg(F.expr("count(*) AS n_entries"), F.expr("avg(points) AS avg_points"))
        .selectExpr(
            "*",
            "100 * n_entries / sum(n_entries) OVER (PARTITION BY gameweek) AS played_pct",
            "avg_points - max(if(active_chip IS NULL, avg_points, NULL)) OVER (PARTITION BY gameweek) AS edge",
        )
        .filter("active_chip IS NOT NULL")
    )


def reconcile_with_transfers(picks: DataFrame, transfers: DataFrame) -> DataFrame:
    """Return per-player mismatches between an entry's lineup changes and its logged transfers."""
    ownership_flags = get_latest_rows_per_key(picks, ["entry_id", "event"]).selectExpr(
        "entry_id",
        "element AS player_id",
        "stack(2, event, 1L, 0L, event + 1, 0L, 1L) AS (gameweek, held, held_before)",
    )
    transfer_deltas = get_current_transfer_logs(transfers).selectExpr(
        "entry_id",
        "event AS gameweek",
        "stack(2, element_in, 1L, element_out, -1L) AS (player_id, traded)",
    )
    mismatches = (
        ownership_flags.unionByName(transfer_deltas.dropna(), allowMissingColumns=True)
        .groupBy("entry_id", "gameweek", "player_id")
        .agg(
            F.expr("coalesce(max(held) - max(held_before), 0) AS lineup_change"),
            F.expr("coalesce(sum(traded), 0) AS logged_change"),
        )
        .filter("lineup_change != logged_change")
    )
    consecutive_gameweeks = (
        picks.selectExpr("entry_id", "event AS gameweek")
        .distinct()
        .withColumn(
            "previous",
            F.expr("lag(gameweek) OVER (PARTITION BY entry_id ORDER BY gameweek)"),
        )
        .filter("previous = gameweek - 1")
    )
    return lookup(
        mismatches, consecutive_gameweeks, ["entry_id", "gameweek"], "left_semi"
    )
