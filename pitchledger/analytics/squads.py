"""Daily roster metrics, plus squad, top mover and replacement reports for all tracked entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.entities import (
    STATUS_AVAILABLE,
    STARTING_SLOTS,
    get_current_picks,
    get_current_squads,
    newest_players,
    player_days,
    get_roster_join_key,
)
from pitchledger.functions.market import COMPARISON_DECIMALS, tenths_to_millions
from pitchledger.operators.joins import lookup
from pitchledger.operators.ordering import top_n_per_group
from pitchledger.operators.snapshots import on_newest_day
from pitchledger.operators.trends import PLAYER_WINDOW
from pitchledger.runtime import checkpoint_and_aggregate


def _get_squads_with_max_size(picks: DataFrame) -> tuple[DataFrame, int]:
    """Return the current squads and the maximum squad size, which bounds how many ranked candidates are needed."""
    return checkpoint_and_aggregate(
        get_current_squads(picks), "coalesce(max(size(squad)), 0)"
    )


def get_latest_squads(players: DataFrame, roster: DataFrame) -> DataFrame:
    """Aggregate a roster's value, points, ownership and unavailable player count by day and role.

    The roster is deduplicated and joined by name or id. A roster row contributes only on days when it matches
    exactly one player; otherwise it is counted as ambiguous or unmatched.
    """
    join_key = get_roster_join_key(roster)
    metric_columns = ("now_cost", "total_points", "ownership_pct", "status")
    roster_players = players.withColumn("player_id", F.col("id")).join(
        roster, join_key, "left_semi"
    )
    matched_players = (
        player_days(roster_players, "web_name", *metric_columns)
        .groupBy("snapshot_date", join_key)
        .agg(
            F.expr("count(*) AS n_fitting"),
            F.expr(
                f"if(count(*) = 1, first(({', '.join(metric_columns)})), NULL) AS one"
            ),
        )
    )
    roster_rows = roster.selectExpr(f"collect_set(({join_key}, role))").scalar()
    return (
        players.select("snapshot_date")
        .distinct()
        .withColumn("places", roster_rows)
        .selectExpr("snapshot_date", "inline(places)")
        .join(matched_players, ["snapshot_date", join_key], "left")
        .groupBy("snapshot_date", "role")
        .agg(
            F.expr("count(one) AS n_players"),
            F.expr("count_if(n_fitting > 1) AS n_ambiguous"),
            F.expr("count_if(n_fitting IS NULL) AS n_unmatched"),
            F.expr(f"count_if(one.status != '{STATUS_AVAILABLE}') AS n_unavailable"),
            F.expr(f"{tenths_to_millions('sum(one.now_cost)')} AS worth_m"),
            F.expr("sum(one.total_points) AS total_points"),
            F.expr("avg(one.ownership_pct) AS avg_ownership_pct"),
        )
    )


def squads_latest(picks: DataFrame, players: DataFrame) -> DataFrame:
    """Join each entry's current picks to the latest price, ownership and trends by player id."""
    trends = player_days(
        players, "web_name", "status", "price_m", "ownership_pct"
    ).selectExpr(
        "*",
        f"{PLAYER_WINDOW.change('ownership_pct', 7)} AS ownership_chg_7d",
        f"{PLAYER_WINDOW.change_since_first('price_m')} AS price_chg_since_start",
    )
    current_picks = get_current_picks(picks).selectExpr(
        "entry_id",
        "slot",
        "gameweek",
        f"if(slot <= {STARTING_SLOTS}, 'XI', 'Bench') AS role",
        "player_id",
    )
    return lookup(
        current_picks,
        on_newest_day(trends, of=players).drop("snapshot_date"),
        "player_id",
    )


def top_movers(picks: DataFrame, players: DataFrame, limit: int = 5) -> DataFrame:
    """Return, for each entry, the players outside its squad with the largest 3-day ownership gains.

    An entry excludes at most its own squad, so one global ranking of `limit` plus the maximum squad size covers
    all entries.
    """
    squads, max_squad_size = _get_squads_with_max_size(picks)
    ownership_change_expr = (
        f"round({PLAYER_WINDOW.change('ownership_pct', 3)}, {COMPARISON_DECIMALS})"
    )
    trends = player_days(players, "web_name", "minutes", "ownership_pct").withColumn(
        "ownership_chg_3d", F.expr(ownership_change_expr)
    )
    candidates = (
        on_newest_day(trends, of=players)
        .filter("minutes > 0 AND ownership_chg_3d > 0")
        .selectExpr(
            "struct(-ownership_chg_3d AS fall, player_id, web_name, ownership_chg_3d) AS mover"
        )
        .orderBy("mover")
        .limit(limit + max_squad_size)
        .selectExpr("sort_array(collect_list(mover))")
    )
    unowned_expr = f"slice(filter(leaders, mover -> NOT array_contains(squad, mover.player_id)), 1, {limit})"
    return (
        squads.withColumn("leaders", candidates.scalar())
        .selectExpr("entry_id", f"posexplode({unowned_expr}) AS (position, mover)")
        .selectExpr(
            "entry_id",
            "position + 1L AS place",
            "mover.player_id",
            "mover.web_name",
            "mover.ownership_chg_3d",
        )
    )


def _top_players_by_budget(
    players: DataFrame, budgets: DataFrame, limit: int, max_price: int
) -> DataFrame:
    """Return the top `limit` available, affordable players by form per `element_type` and `budget` up to `max_price`.

    Prices below `budget + 1` decompose into dyadic ranges, one per set bit of that number. The top players are
    precomputed per range, so each budget merges only a few short lists regardless of the number of prices and budgets.
    """

    def explode_price_ranges(
        df: DataFrame, amount_expr: str, bit_value: int
    ) -> DataFrame:
        return (
            df.selectExpr(
                "*", f"explode(sequence(0, {min(max_price.bit_length(), 62)})) AS level"
            )
            .filter(f"getbit({amount_expr}, level) = {bit_value}")
            .selectExpr("*", f"shiftright({amount_expr}, level + 1) AS higher_digits")
        )

    range_keys = ["element_type", "level", "higher_digits"]
    candidates = explode_price_ranges(
        players.filter(f"status = '{STATUS_AVAILABLE}'"), "now_cost", 0
    )
    top_per_range = (
        top_n_per_group(candidates, range_keys, "form DESC, now_cost, player_id", limit)
        .groupBy(*range_keys)
        .agg(
            F.expr(
                "collect_list(struct(-form AS lack_of_form, now_cost, player_id, form)) AS offers"
            )
        )
    )
    return (
        lookup(
            explode_price_ranges(budgets.filter("budget > 0"), "budget + 1", 1),
            top_per_range,
            range_keys,
            "inner",
        )
        .groupBy("element_type", "budget")
        .agg(
            F.expr(
                f"slice(sort_array(flatten(collect_list(offers))), 1, {limit}) AS offers"
            )
        )
    )


def affordable_replacements(
    picks: DataFrame, history: DataFrame, players: DataFrame
) -> DataFrame:
    """Find the best-form replacement for each owned player, omitting players with no upgrade.

    A replacement must play the same position and be available, affordable and outside the entry's squad.
    """
    squads, max_squad_size = _get_squads_with_max_size(picks)
    latest_players = newest_players(
        players, "element_type", "now_cost", "form", "status"
    ).filter("element_type IS NOT NULL AND now_cost > 0 AND form IS NOT NULL")
    latest_players, max_price = checkpoint_and_aggregate(
        latest_players, "coalesce(max(now_cost), 0)"
    )
    bank_balances = history.groupBy("entry_id").agg(
        F.expr("max_by(bank, struct(snapshot_date, event)) AS bank")
    )
    owned_players = squads.join(bank_balances, "entry_id", "left").selectExpr(
        "*", "explode(squad) AS player_id"
    )
    budget = F.expr(f"now_cost + least(coalesce(bank, 0), {max_price} - now_cost)")
    with_budgets = lookup(
        owned_players, latest_players, "player_id", "inner"
    ).withColumn("budget", budget)
    # A squad-sized shortlist is enough: at most squad size - 1 owned players can outrank the one being replaced.
    shortlists = _top_players_by_budget(
        latest_players,
        with_budgets.select("element_type", "budget").distinct(),
        max_squad_size,
        max_price,
    )
    return (
        lookup(with_budgets, shortlists, ["element_type", "budget"])
        .withColumn(
            "best",
            F.expr(
                "get(filter(offers, offer -> NOT array_contains(squad, offer.player_id)), 0)"
            ),
        )
        .filter("best.form > form")
        .selectExpr(
            "entry_id",
            "player_id",
            "best.player_id AS replacement_id",
            "best.form - form AS form_gain",
            f"{tenths_to_millions('best.now_cost - now_cost')} AS extra_cost_m",
        )
    )
