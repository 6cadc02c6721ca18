"""Validation and id resolution for manually entered roster names, which must match the feed's spelling exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.operators.joins import lookup
from pitchledger.operators.ordering import add_global_row_number
from pitchledger.operators.snapshots import on_newest_day


def name_directory(players: DataFrame) -> DataFrame:
    """Return all distinct player names, ranked in byte order."""
    return add_global_row_number(
        players.select("web_name").distinct(), ["web_name"], "sort_rank"
    )


def resolve_roster_ids(players: DataFrame, roster: DataFrame) -> DataFrame:
    """Return each roster row's `role` and `player_id`: the lowest id with that exact name in any snapshot, or null."""
    ids_by_name = (
        players.join(roster, "web_name", "left_semi")
        .groupBy("web_name")
        .agg(F.expr("min(id) AS player_id"))
    )
    return roster.join(ids_by_name, "web_name", "left").select("player_id", "role")


def _find_closest_names(unmatched_names: DataFrame, candidates: DataFrame) -> DataFrame:
    """Fuzzy match a small set of names by Levenshtein distance. Each task searches its partition of `candidates`."""
    return (
        candidates.selectExpr("web_name AS suggestion")
        .withColumn(
            "typed", unmatched_names.selectExpr("collect_list(web_name)").scalar()
        )
        .selectExpr("suggestion", "explode(typed) AS web_name")
        .groupBy("web_name")
        .agg(
            F.expr(
                "min(struct(bigint(levenshtein(web_name, suggestion)) AS distance, suggestion)) AS nearest"
            )
        )
        .select("web_name", "nearest.suggestion", "nearest.distance")
    )


def roster_spelling_check(players: DataFrame, roster: DataFrame) -> DataFrame:
    """Classify each roster name as `ok`, `ambiguous`, `gone` or `unknown`, and suggest spellings for unknown names."""
    roster_names = roster.select("web_name").dropna().distinct()
    latest_name_counts = (
        on_newest_day(players)
        .filter("web_name IS NOT NULL")
        .groupBy("web_name")
        .agg(F.expr("count(DISTINCT id) AS n_players"))
    )
    historical_matches = (
        players.join(roster_names, "web_name", "left_semi")
        .selectExpr("web_name", "true AS was_seen")
        .distinct()
    )
    latest_matches = latest_name_counts.join(roster_names, "web_name", "left_semi")
    suggestions = _find_closest_names(
        roster_names.join(historical_matches, "web_name", "left_anti"),
        latest_name_counts,
    )
    verdict_expr = """
        CASE WHEN n_players = 1 THEN 'ok' WHEN n_players > 1 THEN 'ambiguous'
             WHEN was_seen THEN 'gone' ELSE 'unknown' END"""
    for lookup_df in (latest_matches, historical_matches, suggestions):
        roster_names = lookup(roster_names, lookup_df, "web_name")
    return roster_names.selectExpr(
        "web_name",
        "coalesce(n_players, 0) AS n_players",
        f"{verdict_expr} AS verdict",
        "suggestion",
        "distance",
    )
