"""Player match logs and season-by-season career statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.entities import player_days, map_days_to_seasons
from pitchledger.functions.market import tenths_to_millions
from pitchledger.functions.parsing import parse_timestamp
from pitchledger.operators.joins import lookup
from pitchledger.operators.snapshots import get_latest_values
from pitchledger.operators.trends import TimeSeriesWindow
from pitchledger.runtime import checkpoint

# Maps each per-match metric to the season-to-date column it is derived from.
MATCH_METRICS = {
    "minutes": "minutes",
    "points": "total_points",
    "xg": "expected_goals",
    "xa": "expected_assists",
}
SEASON_COLUMNS = ("code", "web_name", "total_points", "minutes")


def _unpivot_fixtures_by_team(fixtures: DataFrame) -> DataFrame:
    """Return one row per finished match and team."""
    return (
        get_latest_values(
            fixtures, ["id"], ["event", "kickoff_time", "home", "away", "finished"]
        )
        .filter("finished AND home != away")
        .selectExpr(
            "id AS fixture_id",
            "event AS gameweek",
            f"{parse_timestamp('kickoff_time')} AS kickoff",
            "stack(2, home, away, true, away, home, false) AS (team, opponent, is_home)",
        )
    )


def build_player_match_log(players: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Derive each player's match metrics from the change in season-to-date totals between consecutive kickoffs.

    Matches are joined to each player's few team tenure intervals first, then unioned with the daily snapshots.
    """
    snapshots = player_days(players, "snapshot_ts", "team", *MATCH_METRICS.values())
    snapshot_window = TimeSeriesWindow("player_id", "snapshot_ts, snapshot_date")
    team_tenures = (
        snapshots.withColumn("team_before", F.expr(snapshot_window.previous("team")))
        .filter("team IS DISTINCT FROM team_before")
        .selectExpr(
            "player_id",
            "team",
            "snapshot_ts AS joined",
            f"{snapshot_window.following('snapshot_ts')} AS moved",
        )
    )
    within_tenure = "joined < kickoff AND (moved IS NULL OR kickoff <= moved)"
    player_matches = lookup(
        team_tenures,
        _unpivot_fixtures_by_team(fixtures),
        "team",
        "inner",
        within_tenure,
    )
    totals_expr = f"struct(snapshot_ts, snapshot_date, {', '.join(MATCH_METRICS.values())}) AS totals"
    # Match rows have a null snapshot_date, so they sort before a snapshot taken exactly at kickoff.
    timeline = snapshots.selectExpr(
        "player_id", "snapshot_ts", "snapshot_date", totals_expr
    ).unionByName(
        player_matches.selectExpr("* EXCEPT (joined, moved)", "kickoff AS snapshot_ts"),
        allowMissingColumns=True,
    )
    later_matches_window = "PARTITION BY player_id ORDER BY -unix_micros(kickoff) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        timeline.selectExpr(
            "*",
            f"{snapshot_window.so_far('last(totals, true)')} AS opening",
            "max(totals) OVER (PARTITION BY player_id) AS final",
        )
        .filter("totals IS NULL")
        .withColumn(
            "closing",
            F.expr(f"coalesce(min(opening) OVER ({later_matches_window}), final)"),
        )
        .selectExpr(
            *"fixture_id player_id gameweek kickoff team opponent is_home".split(),
            *(
                f"nullif(closing, opening).{column} - opening.{column} AS {metric}"
                for metric, column in MATCH_METRICS.items()
            ),
        )
    )


def build_career_stats(players: DataFrame, gameweeks: DataFrame) -> DataFrame:
    """Return stats per player ID and season, with previous-season and career-to-date values linked by `code`."""
    price_expr = tenths_to_millions("now_cost")
    season_stats = checkpoint(
        lookup(
            players,
            checkpoint(map_days_to_seasons(players, gameweeks)),
            "snapshot_date",
        )
        .filter("season IS NOT NULL")
        .groupBy("season", F.expr("id AS player_id"))
        .agg(
            *(
                F.expr(f"max_by({name}, nvl2({name}, snapshot_date, NULL)) AS {name}")
                for name in SEASON_COLUMNS
            ),
            F.expr(
                f"min_by({price_expr}, snapshot_date) FILTER (WHERE now_cost > 0) AS price_open"
            ),
            F.expr(
                f"max_by({price_expr}, snapshot_date) FILTER (WHERE now_cost > 0) AS price_close"
            ),
        )
    )
    career_window = TimeSeriesWindow("code", "season")
    career_history = (
        season_stats.filter("code IS NOT NULL")
        .groupBy("code", "season")
        .agg(F.expr("min(struct(player_id, season, total_points, price_close)) AS own"))
        .selectExpr(
            "code",
            "season",
            f"{career_window.previous('own')} AS previous",
            f"{career_window.so_far('count(*)')} AS n_seasons",
            f"{career_window.so_far('sum(own.total_points)')} - coalesce(own.total_points, 0) AS earlier_points",
        )
    )
    return lookup(season_stats, career_history, ["code", "season"]).selectExpr(
        *season_stats.columns,
        "previous.season AS prev_season",
        "previous.player_id AS prev_player_id",
        "previous.total_points AS prev_points",
        "price_open - previous.price_close AS repricing_m",
        "coalesce(n_seasons, 1) AS n_seasons",
        "coalesce(earlier_points, 0) + coalesce(total_points, 0) AS career_points",
    )
