"""Referential integrity and numeric coercion checks for lookups and casts that silently produce nulls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.functions.parsing import parse_number
from pitchledger.operators.evolution import union_all
from pitchledger.operators.joins import lookup
from pitchledger.runtime import checkpoint
from pitchledger.sources.tables import NUMERIC_STRING_FIELDS


def count_orphaned_rows(
    check_name: str, df: DataFrame, columns: Sequence[str], reference_df: DataFrame
) -> DataFrame:
    """Count, per day, all rows in `df` and those with a foreign key in `columns` missing from `reference_df`.

    `reference_df` must contain distinct `id` values, or distinct (`id`, `snapshot_date`) pairs to match per day.
    """
    for column in columns:
        reference_keys = reference_df.withColumnRenamed("id", column)
        df = lookup(
            df,
            reference_keys.selectExpr("*", f"true AS has_{column}"),
            reference_keys.columns,
        )
    orphan_condition = " OR ".join(f"has_{column} IS NULL" for column in columns)
    return (
        df.groupBy("snapshot_date")
        .agg(
            F.expr("count(*) AS n_checked"),
            F.expr(f"count_if({orphan_condition}) AS n_failed"),
        )
        .selectExpr(f"'{check_name}' AS check_name", "*")
    )


def integrity_report(
    players: DataFrame,
    teams: DataFrame,
    element_types: DataFrame,
    fixtures: DataFrame,
    picks: DataFrame,
    transfers: DataFrame,
) -> DataFrame:
    """Count the distinct rows that reference an unknown team, position or player, per check and day."""
    team_keys = teams.select("id", "snapshot_date").distinct()
    player_ids = checkpoint(players.select("id").distinct())
    player_rows = players.select(
        "id", "snapshot_date", "team", "element_type"
    ).distinct()
    fixture_rows = fixtures.select("id", "snapshot_date", "home", "away").distinct()
    pick_rows = picks.select("entry_id", "slot", "snapshot_date", "element").distinct()
    return union_all(
        [
            count_orphaned_rows("player_team", player_rows, ["team"], team_keys),
            count_orphaned_rows(
                "player_position",
                player_rows,
                ["element_type"],
                element_types.select("id"),
            ),
            count_orphaned_rows(
                "fixture_teams", fixture_rows, ["home", "away"], team_keys
            ),
            count_orphaned_rows("pick_player", pick_rows, ["element"], player_ids),
            count_orphaned_rows(
                "transfer_players",
                transfers.distinct(),
                ["element_in", "element_out"],
                player_ids,
            ),
        ]
    )


def coercion_report(
    players: DataFrame, columns: Sequence[str] = NUMERIC_STRING_FIELDS
) -> DataFrame:
    """Count null, unparseable and valid values per day and numeric string column, with the valid min and max."""
    return (
        players.selectExpr("id", "snapshot_date", *columns)
        .distinct()
        .unpivot("snapshot_date", list(columns), "column_name", "text")
        .withColumn("number", F.expr(parse_number("text")))
        .groupBy("snapshot_date", "column_name")
        .agg(
            F.expr("count(*) - count(text) AS n_null"),
            F.expr("count(text) - count(number) AS n_bad"),
            F.expr("count(number) AS n_good"),
            F.expr("min(number) AS min_value"),
            F.expr("max(number) AS max_value"),
        )
    )
