"""Silver-layer tables that back the dashboard views."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchledger.functions.market import points_per_million
from pitchledger.functions.parsing import parse_timestamp
from pitchledger.operators.trends import TimeSeriesWindow, add_trends, trend_columns

# Analyst-facing player columns, in display order.
PLAYER_BASE_COLUMNS = (
    "snapshot_date",
    "player_id",
    "web_name",
    "team_short",
    "team_name",
    "position",
    "price_m",
    "ownership_pct",
    "net_transfers_event",
    "transfers_in_event",
    "transfers_out_event",
    "total_points",
    "event_points",
    "form",
    "minutes",
    "starts",
    "xgi_per_90",
    "expected_goals",
    "expected_assists",
    "status",
    "news",
    "chance_of_playing_next_round",
    "penalties_order",
    "corners_and_indirect_freekicks_order",
    "direct_freekicks_order",
)
SILVER_PLAYER_COLUMNS = (*PLAYER_BASE_COLUMNS, *trend_columns(), "points_per_million")
# Maps each renamed silver column to its source column in the feed.
SOURCE_COLUMN_MAPPING = {
    "player_id": "id",
    "ownership_pct": "selected_by_percent",
    "xgi_per_90": "expected_goal_involvements_per_90",
}


def project_player_columns(bronze_players: DataFrame) -> DataFrame:
    """Select the base columns, aliased to their analyst-facing names."""
    return bronze_players.selectExpr(
        *(
            f"{SOURCE_COLUMN_MAPPING.get(name, name)} AS {name}"
            for name in PLAYER_BASE_COLUMNS
        )
    )


def silver_players(bronze_players: DataFrame) -> DataFrame:
    """Return one row per player and day, with ownership and price trends over the player's full history.

    Records with a null id are dropped. Deduplication keeps the last record from the lowest `league_id` for each
    player and day. It shares a single shuffle and sort with the trend calculation.
    """
    tiebreakers = (
        "league_id, record_no DESC"
        if "record_no" in bronze_players.columns
        else "league_id"
    )
    previous_date_expr = TimeSeriesWindow(
        "id", f"snapshot_date, {tiebreakers}"
    ).previous("snapshot_date")
    deduplicated_df = (
        bronze_players.filter("id IS NOT NULL")
        .selectExpr("*", f"{previous_date_expr} AS _day_before")
        .filter("snapshot_date IS DISTINCT FROM _day_before")
    )
    return add_trends(project_player_columns(deduplicated_df)).selectExpr(
        "*", f"{points_per_million('total_points', 'price_m')} AS points_per_million"
    )


def silver_transfers(bronze_transfers: DataFrame) -> DataFrame:
    """Return transfers with analyst-facing column names. A transfer appears once per capture that contains it."""
    return bronze_transfers.selectExpr(
        "entry_id",
        "event AS gameweek",
        "element_in AS player_in_id",
        "element_out AS player_out_id",
        "element_in_m AS price_in",
        "element_out_m AS price_out",
        f"{parse_timestamp('time')} AS transferred_at",
        "snapshot_ts",
    )
