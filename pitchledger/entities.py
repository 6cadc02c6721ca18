"""Deduplicated and latest-state entity views derived from the snapshot tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.functions.market import (
    tenths_to_millions,
    net_transfers,
    transfer_pressure,
)
from pitchledger.functions.parsing import parse_timestamp, parse_number, to_utc_date
from pitchledger.operators.snapshots import (
    get_latest_rows_per_key,
    get_latest_values,
    on_newest_day,
)
from pitchledger.sources.tables import NUMERIC_STRING_FIELDS

STATUS_AVAILABLE = "a"
STARTING_SLOTS = 11
PLAYER_MEASURES = {
    "price_m": tenths_to_millions("now_cost"),
    "ownership_pct": parse_number("selected_by_percent"),
    "net_transfers_event": net_transfers(),
    "transfer_pressure": transfer_pressure(
        net_transfers(), parse_number("selected_by_percent")
    ),
    **{name: parse_number(name) for name in NUMERIC_STRING_FIELDS},
}


def player_measure_exprs(*columns: str) -> list[str]:
    """Build aliased select expressions for stored player columns or derived `PLAYER_MEASURES`."""
    return [f"{PLAYER_MEASURES.get(name, name)} AS {name}" for name in columns]


def player_days(players: DataFrame, *columns: str) -> DataFrame:
    """Return one row per `player_id` and `snapshot_date`, with `columns` resolved by `player_measure_exprs`.

    Rows are deduplicated within each input partition before the shuffle, so heavy duplication does not cause skew.
    """
    return players.selectExpr(
        "id AS player_id", "snapshot_date", *player_measure_exprs(*columns)
    ).distinct()


def newest_players(players: DataFrame, *columns: str) -> DataFrame:
    """Return `player_days` for the latest snapshot date, without the `snapshot_date` column."""
    return player_days(on_newest_day(players), *columns).drop("snapshot_date")


def get_roster_join_key(roster: DataFrame) -> str:
    """Return the roster's join key, preferring `player_id` because names can collide or change."""
    return "player_id" if "player_id" in roster.columns else "web_name"


def gameweek_days(gameweeks: DataFrame) -> DataFrame:
    """Map each snapshot date to the lowest `gameweek` flagged as current, omitting dates with none."""
    return (
        gameweeks.filter("is_current")
        .groupBy("snapshot_date")
        .agg(F.expr("min(id) AS gameweek"))
    )


def map_days_to_seasons(players: DataFrame, gameweeks: DataFrame) -> DataFrame:
    """Map each snapshot date to its `season`, the UTC year of the gameweek 1 deadline.

    Dates without a parseable deadline are forward-filled from the most recent snapshot that has one.
    """
    known_seasons = gameweeks.filter("id = 1").selectExpr(
        "snapshot_date",
        f"bigint(year({to_utc_date(parse_timestamp('deadline_time'))})) AS season",
    )
    return (
        known_seasons.unionByName(
            players.select("snapshot_date"), allowMissingColumns=True
        )
        .groupBy("snapshot_date")
        .agg(F.expr("max(season) AS season"))
        .withColumn(
            "season", F.expr("last(season, true) OVER (ORDER BY snapshot_date)")
        )
    )


def latest_matches(fixtures: DataFrame) -> DataFrame:
    """Return the latest record for each match, so corrections supersede earlier values."""
    flattened = fixtures.selectExpr(
        "*", "score.home AS home_goals", "score.away AS away_goals"
    )
    return get_latest_values(
        flattened,
        ["id"],
        ["league_id", "event", "home", "away", "finished", "home_goals", "away_goals"],
    )


def filter_played_matches(fixtures: DataFrame) -> DataFrame:
    """Return finished matches between two different clubs where both scores are non-null."""
    return latest_matches(fixtures).filter(
        "finished AND home != away AND home_goals IS NOT NULL AND away_goals IS NOT NULL"
    )


def get_latest_gameweek_results(history: DataFrame) -> DataFrame:
    """Return the latest result per entry and `gameweek`, with `net_points` after transfer costs."""
    results = get_latest_values(
        history,
        ["entry_id", "event"],
        ["points", "event_transfers_cost", "value", "bank"],
    )
    return results.withColumnRenamed("event", "gameweek").selectExpr(
        "*", "coalesce(points, 0) - coalesce(event_transfers_cost, 0) AS net_points"
    )


def _distinct_picks(picks: DataFrame) -> DataFrame:
    return picks.selectExpr(
        "entry_id", "event AS gameweek", "slot", "element AS player_id", "multiplier"
    ).distinct()


def get_latest_lineups(picks: DataFrame) -> DataFrame:
    """Return the deduplicated picks from the latest snapshot of each entry and `gameweek`."""
    return _distinct_picks(get_latest_rows_per_key(picks, ["entry_id", "event"]))


def get_current_picks(picks: DataFrame) -> DataFrame:
    """Return the deduplicated picks from each entry's latest snapshot."""
    return _distinct_picks(get_latest_rows_per_key(picks, ["entry_id"]))


def get_current_squads(picks: DataFrame) -> DataFrame:
    """Return one row per entry with `squad`, the sorted player ids of its latest lineup (at most one per slot)."""
    latest_picks = get_latest_rows_per_key(picks, ["entry_id"])
    return latest_picks.groupBy("entry_id").agg(
        F.expr("sort_array(collect_set(element)) AS squad")
    )


def get_current_transfer_logs(transfers: DataFrame) -> DataFrame:
    """Return each entry's latest deduplicated transfer log, reflecting corrections and omitting withdrawn transfers."""
    return (
        get_latest_rows_per_key(transfers, ["entry_id"])
        .drop("snapshot_date")
        .distinct()
    )


def get_current_valid_transfers(transfers: DataFrame) -> DataFrame:
    """Return distinct transfers from the latest logs that have both player ids and a valid `transferred_at`."""
    return (
        get_latest_rows_per_key(transfers, ["entry_id"])
        .selectExpr(
            "entry_id",
            f"{parse_timestamp('time')} AS transferred_at",
            "element_in",
            "element_out",
        )
        .dropna()
        .distinct()
    )
