"""Forecasts of a player's next price change, ownership change and gameweek points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.entities import (
    STATUS_AVAILABLE,
    gameweek_days,
    player_days,
    player_measure_exprs,
)
from pitchledger.functions.market import OWNERS_PER_PERCENTAGE_POINT, net_transfers
from pitchledger.models.learning import classify, fit_predict_ridge
from pitchledger.operators.joins import lookup
from pitchledger.operators.snapshots import get_latest_values, get_max_snapshot_date
from pitchledger.operators.trends import PLAYER_WINDOW, TimeSeriesWindow

HOLDOUT_DAYS = 11
MINUTES_PER_MATCH = 90


def _normalize_by_ownership(flow_expr: str) -> str:
    """Divide a flow (in percentage points) by ownership, with tanh so low-ownership players do not dominate the fit."""
    return f"tanh(5 * {flow_expr} / (abs(owned) + 0.1))"


def _log_scale(figure: str) -> str:
    """Apply a signed log transform, near-linear up to about 100, so extreme feed values cannot overflow the fit."""
    return f"sign({figure}) * 1000 * log1p(abs({figure}) / 1000)"


PRICE_FEATURES = {
    "gameweek_pressure": _normalize_by_ownership("gameweek_flow"),
    "daily_pressure": _normalize_by_ownership("flow / days"),
    "pressure_at_this_price": _normalize_by_ownership("flow_at_this_price"),
    "just_moved": "price_move",
}
OWNERSHIP_FEATURES = {
    "daily_flow": "flow / days",
    "flow_this_gameweek": "gameweek_flow",
    "daily_change": f"{PLAYER_WINDOW.change('owned')} / days",
    "recent_change": PLAYER_WINDOW.change("owned", 3),
    "owners_at_risk": f"if(status != '{STATUS_AVAILABLE}', owned, 0)",
}
POINTS_FEATURES = {
    "game_estimate": "ep_next",
    "will_play": "availability",
    "playing_time": f"availability * try_divide(minutes, {MINUTES_PER_MATCH} * gameweek)",
    "recent_form": "availability * form",
    "season_form": "availability * points_per_game",
    "goal_threat": "availability * expected_goal_involvements_per_90",
}


def build_market_history(
    players: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Build daily player rows with transfer flows in percentage points of ownership, computed without lookahead.

    The cutoff is `holdout_days` before the latest snapshot date. `trains` flags rows whose next snapshot, which
    provides the label, is on or before the cutoff. `scored` flags rows dated on or after the cutoff.
    """
    window = PLAYER_WINDOW
    counters_reset = f"{window.change('transfers_in_event')} < 0 OR {window.change('transfers_out_event')} < 0"
    cutoff = F.date_sub(get_max_snapshot_date(players).scalar(), holdout_days)
    return (
        player_days(
            players,
            "now_cost",
            "ownership_pct",
            "transfers_in_event",
            "transfers_out_event",
            "status",
        )
        .selectExpr(
            "*",
            f"{window.so_far('last(ownership_pct, true)')} AS owned",
            f"{window.so_far('last(if(now_cost > 0, now_cost, NULL), true)')} AS cost",
            f"{net_transfers()} / {OWNERS_PER_PERCENTAGE_POINT} AS gameweek_flow",
            f"datediff(snapshot_date, {window.previous('snapshot_date')}) AS days",
            f"{window.following('snapshot_date')} AS next_date",
        )
        .selectExpr(
            "*",
            f"if({counters_reset}, gameweek_flow, {window.change('gameweek_flow')}) AS flow",
            f"sign({window.change('cost')}) AS price_move",
        )
        .withColumn("cutoff", cutoff)
        .selectExpr(
            "*", "next_date <= cutoff AS trains", "snapshot_date >= cutoff AS scored"
        )
    )


def _build_examples(
    history: DataFrame, features: dict[str, str], label_expr: str
) -> DataFrame:
    feature_exprs = (f"{expr} AS {name}" for name, expr in features.items())
    return history.selectExpr(
        "player_id", "snapshot_date", "trains", "scored", label_expr, *feature_exprs
    )


def price_change_chances(players: DataFrame) -> DataFrame:
    """Predict price rise and fall probabilities for each held-out row's next snapshot, with the actual `outcome`."""
    window = PLAYER_WINDOW
    flow_at_last_move = window.so_far(
        "last(if(price_move != 0, total_flow, NULL), true)"
    )
    history = (
        build_market_history(players)
        .selectExpr(
            "*",
            f"{window.so_far('sum(flow)')} AS total_flow",
            f"{window.following('now_cost')} AS next_cost",
        )
        .selectExpr(
            "*", f"total_flow - coalesce({flow_at_last_move}, 0) AS flow_at_this_price"
        )
    )
    label_expr = "if(now_cost > 0 AND next_cost > 0, bigint(sign(next_cost - now_cost)), NULL) AS outcome"
    examples = _build_examples(history, PRICE_FEATURES, label_expr).filter(
        "outcome IS NOT NULL"
    )
    return classify(
        examples.selectExpr("*", "outcome + 1 AS label"),
        list(PRICE_FEATURES),
        "label",
        3,
    ).selectExpr(
        "player_id",
        "snapshot_date",
        "outcome",
        "chances[2] AS p_rise",
        "least(chances[0], 1 - chances[2]) AS p_fall",
    )


def ownership_forecast(players: DataFrame) -> DataFrame:
    """Return the predicted and actual ownership change from each held-out row to its next snapshot."""
    label_expr = (
        f"{PLAYER_WINDOW.following('ownership_pct')} - ownership_pct AS actual_chg"
    )
    examples = _build_examples(
        build_market_history(players), OWNERSHIP_FEATURES, label_expr
    ).filter("actual_chg IS NOT NULL")
    return fit_predict_ridge(
        examples, list(map(_log_scale, OWNERSHIP_FEATURES)), "actual_chg"
    ).selectExpr(
        "player_id", "snapshot_date", "actual_chg", "prediction AS predicted_chg"
    )


def forecast_points(players: DataFrame, gameweeks: DataFrame) -> DataFrame:
    """Predict each player's points for the last two gameweeks, using data as of the end of the preceding gameweek."""
    calendar = gameweek_days(gameweeks)
    input_cols = (
        "event_points",
        "status",
        "chance_of_playing_next_round",
        "minutes",
        "ep_next",
        "form",
        "points_per_game",
        "expected_goal_involvements_per_90",
    )
    snapshots = lookup(players, calendar, "snapshot_date", "inner")
    lead = TimeSeriesWindow("player_id", "gameweek").following
    availability = f"coalesce(chance_of_playing_next_round / 100, double(status = '{STATUS_AVAILABLE}'), 1)"
    examples = (
        get_latest_values(snapshots, ["id", "gameweek"], input_cols)
        .selectExpr("id AS player_id", "gameweek", *player_measure_exprs(*input_cols))
        .selectExpr(
            "*",
            f"{availability} AS availability",
            f"{lead('gameweek')} AS next_gameweek",
            f"{lead('event_points')} AS actual_points",
        )
        .filter("next_gameweek = gameweek + 1 AND actual_points IS NOT NULL")
        .withColumn("last_gameweek", calendar.selectExpr("max(gameweek)").scalar())
        .selectExpr(
            "player_id",
            "next_gameweek",
            "actual_points",
            "next_gameweek < last_gameweek - 1 AS trains",
            "NOT trains AS scored",
            *(f"{expr} AS {name}" for name, expr in POINTS_FEATURES.items()),
        )
    )
    return fit_predict_ridge(
        examples, list(map(_log_scale, POINTS_FEATURES)), "actual_points"
    ).selectExpr(
        "player_id",
        "next_gameweek AS gameweek",
        "actual_points",
        "prediction AS predicted_points",
    )
