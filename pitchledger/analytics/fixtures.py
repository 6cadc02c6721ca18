"""Fixture analytics: standings, upcoming matches, schedule changes and team Elo ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.entities import latest_matches, filter_played_matches
from pitchledger.functions.parsing import parse_timestamp
from pitchledger.operators.evolution import union_all
from pitchledger.operators.joins import lookup
from pitchledger.operators.ordering import rank_by_score
from pitchledger.operators.snapshots import on_newest_day
from pitchledger.operators.trends import TimeSeriesWindow
from pitchledger.runtime import checkpoint, checkpoint_and_aggregate, empty_dataframe

# Elo parameters: the initial rating, the maximum change per match, and the rating difference for 10:1 odds.
INITIAL_RATING = 1500
ELO_K_FACTOR = 20
RATING_SCALE = 400


def league_table(fixtures: DataFrame) -> DataFrame:
    """Rank the teams in each league by points, then goal difference, then goals scored."""
    team_stats = (
        filter_played_matches(fixtures)
        .selectExpr(
            "league_id",
            "stack(2, home, home_goals, away_goals, away, away_goals, home_goals) AS (team_id, scored, conceded)",
        )
        .groupBy("league_id", "team_id")
        .agg(
            F.expr("count(*) AS played"),
            F.expr("count_if(scored > conceded) AS won"),
            F.expr("count_if(scored = conceded) AS drawn"),
            F.expr("count_if(scored < conceded) AS lost"),
            F.expr("sum(scored) AS goals_for"),
            F.expr("sum(conceded) AS goals_against"),
        )
        .selectExpr(
            "*",
            "3 * won + drawn AS points",
            "array(points, goals_for - goals_against, goals_for) AS record",
        )
    )
    return rank_by_score(team_stats, ["league_id"], "record").drop(
        "record", "group_size", "best_score"
    )


def fixture_outlook(
    fixtures: DataFrame, teams: DataFrame, gameweeks: DataFrame, horizon: int = 5
) -> DataFrame:
    """Summarize each team's next `horizon` gameweeks: matches, blank and double gameweeks, and opponent strength."""
    next_gameweek = (
        on_newest_day(gameweeks).filter("is_next").selectExpr("min(id)").scalar()
    )
    team_strengths = (
        on_newest_day(teams).selectExpr("id AS team_id", "strength").distinct()
    )
    team_fixtures = (
        latest_matches(fixtures)
        .withColumn("weeks_ahead", F.col("event") - next_gameweek)
        .filter(f"weeks_ahead BETWEEN 0 AND {horizon - 1} AND finished IS NOT TRUE")
        .selectExpr(
            "event",
            "stack(2, home, away, true, away, home, false) AS (team_id, opponent, at_home)",
        )
        .filter("at_home OR team_id IS DISTINCT FROM opponent")
    )
    gameweek_stats = (
        lookup(team_fixtures, team_strengths.toDF("opponent", "strength"), "opponent")
        .groupBy("team_id", "event")
        .agg(
            F.expr("count(*) AS matches"),
            F.expr("count_if(at_home) AS home_matches"),
            F.expr("sum(strength) AS total_strength"),
            F.expr("count(strength) AS n_rated"),
        )
    )
    return (
        team_strengths.join(gameweek_stats, "team_id", "left")
        .groupBy("team_id")
        .agg(
            F.expr("coalesce(sum(matches), 0) AS n_matches"),
            F.expr("coalesce(sum(home_matches), 0) AS n_home"),
            F.expr(f"{horizon} - count(event) AS n_blank"),
            F.expr("count_if(matches > 1) AS n_double"),
            F.expr(
                "try_divide(sum(total_strength), sum(n_rated)) AS avg_opponent_strength"
            ),
        )
    )


def detect_reschedules(fixtures: DataFrame) -> DataFrame:
    """Detect matches that were postponed, rescheduled or moved between consecutive snapshots."""
    lag = TimeSeriesWindow("fixture_id").previous
    change_type_expr = """
        CASE WHEN new_kickoff IS NULL AND old_kickoff IS NOT NULL THEN 'postponed'
             WHEN old_kickoff IS NULL AND new_kickoff IS NOT NULL THEN 'rescheduled' ELSE 'moved' END"""
    return (
        fixtures.selectExpr(
            "id AS fixture_id",
            "snapshot_date",
            "event AS new_gameweek",
            f"{parse_timestamp('kickoff_time')} AS new_kickoff",
        )
        .distinct()
        .selectExpr(
            "*",
            f"{lag('snapshot_date')} AS seen_before",
            f"{lag('new_gameweek')} AS old_gameweek",
            f"{lag('new_kickoff')} AS old_kickoff",
        )
        .filter(
            "seen_before IS NOT NULL AND NOT (old_gameweek <=> new_gameweek AND old_kickoff <=> new_kickoff)"
        )
        .selectExpr(
            "fixture_id",
            "snapshot_date",
            f"{change_type_expr} AS change_type",
            "old_gameweek",
            "new_gameweek",
            "old_kickoff",
            "new_kickoff",
        )
    )


def _update_elo_ratings(ratings: DataFrame, matches: DataFrame) -> DataFrame:
    """Apply one gameweek's `matches` and return every team's updated rating and match count for that gameweek."""
    for side in ("home", "away"):
        matches = lookup(
            matches,
            ratings.selectExpr(f"team_id AS {side}", f"rating AS {side}_rating"),
            side,
        )
    rating_diff_expr = f"coalesce(away_rating, {INITIAL_RATING}) - coalesce(home_rating, {INITIAL_RATING})"
    home_delta_expr = f"{ELO_K_FACTOR} * (result - 1 / (1 + pow(10, ({rating_diff_expr}) / {RATING_SCALE})))"
    return (
        matches.withColumn("gain", F.expr(home_delta_expr))
        .selectExpr("stack(2, home, gain, away, -gain) AS (team_id, change)")
        .unionByName(ratings.select("team_id", "rating"), allowMissingColumns=True)
        .groupBy("team_id")
        .agg(
            F.expr("count(change) AS n_matches"),
            F.expr(
                f"coalesce(max(rating), {INITIAL_RATING}) + coalesce(sum(change), 0) AS rating"
            ),
        )
    )


def compute_elo_ratings(fixtures: DataFrame) -> DataFrame:
    """Compute each team's Elo rating after every gameweek in which it played.

    Gameweeks run sequentially because each depends on the previous one, but each iteration joins all leagues at once.
    """
    home_result_expr = "(sign(home_goals - away_goals) + 1) / 2 AS result"
    matches, gameweeks = checkpoint_and_aggregate(
        filter_played_matches(fixtures).selectExpr(
            "event", "home", "away", home_result_expr
        ),
        "collect_set(event)",
    )
    ratings = empty_dataframe(
        fixtures.sparkSession,
        "team_id bigint, gameweek bigint, n_matches bigint, rating double",
    )
    history = [ratings]
    for gameweek in sorted(gameweeks):
        ratings = checkpoint(
            _update_elo_ratings(ratings, matches.filter(f"event = {gameweek}"))
        )
        history.append(
            ratings.filter("n_matches > 0").selectExpr("*", f"{gameweek}L AS gameweek")
        )
    return union_all(history)
