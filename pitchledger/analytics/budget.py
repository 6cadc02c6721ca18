"""Budget-constrained squad optimization for each league."""

from __future__ import annotations

import sys
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from pitchledger.entities import newest_players
from pitchledger.ingest.backfill import lookup_position
from pitchledger.operators.ordering import top_n_per_group

# The game's squad rules: players per position, and the budget in tenths of a million.
SQUAD_QUOTAS = {"GK": 2, "DEF": 5, "MID": 5, "FWD": 3}
BUDGET = 1000

RESULT_SCHEMA = pa.schema(
    {
        "league_id": pa.int64(),
        "total_points": pa.int64(),
        "total_cost": pa.int64(),
        "player_ids": pa.list_(pa.int64()),
    }
)

# Pickle the solver by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def solve_squad_knapsack(
    candidates: list[dict], quotas: Mapping[str, int], budget: int
) -> list[dict]:
    """Return the highest-scoring squad that fills `quotas` within `budget`, or an empty list if infeasible.

    Solves an exact-cost knapsack one position at a time, breaking ties by lowest cost. `dp[n, cost]` is the
    maximum points with all earlier positions filled and n players selected for the current one.
    """
    points_by_cost = np.full(budget + 1, -np.inf)
    points_by_cost[0] = 0
    decisions = []
    for position, quota in quotas.items():
        dp = np.vstack([points_by_cost, np.full((quota, budget + 1), -np.inf)])
        improvements = []
        for player in (
            candidate for candidate in candidates if candidate["position"] == position
        ):
            cost = player["now_cost"]
            points_with_player = dp[:-1, : budget + 1 - cost] + player["total_points"]
            improvements.append((player, points_with_player > dp[1:, cost:]))
            np.maximum(dp[1:, cost:], points_with_player, out=dp[1:, cost:])
        decisions.append((quota, improvements))
        points_by_cost = dp[quota]

    remaining_cost = int(points_by_cost.argmax())
    if points_by_cost[remaining_cost] == -np.inf:
        return []
    squad = []
    for open_slots, improvements in reversed(decisions):
        for player, improved in reversed(improvements):
            if (
                open_slots
                and remaining_cost >= player["now_cost"]
                and improved[open_slots - 1, remaining_cost - player["now_cost"]]
            ):
                squad.append(player)
                open_slots -= 1
                remaining_cost -= player["now_cost"]
    return squad


def best_budget_squad(
    players: DataFrame,
    element_types: DataFrame,
    quotas: Mapping[str, int] = SQUAD_QUOTAS,
    budget: int = BUDGET,
) -> DataFrame:
    """Return each league's optimal squad as of the latest snapshot date, with its total points and cost.

    Only the top few players per position and price can be selected. The rest are pruned in Spark first,
    so the solver's input is bounded by the budget and the quotas, not by the size of the league.
    """
    eligible_players = newest_players(
        players, "league_id", "element_type", "now_cost", "total_points"
    ).where(f"now_cost BETWEEN 1 AND {budget} AND total_points IS NOT NULL")
    candidates = top_n_per_group(
        lookup_position(eligible_players, element_types).where("position IS NOT NULL"),
        ["league_id", "position", "now_cost"],
        "total_points DESC, player_id",
        max(quotas.values()),
    )

    def solve_league(league_players: pa.Table) -> pa.Table:
        squad = solve_squad_knapsack(
            league_players.sort_by("player_id").to_pylist(), quotas, budget
        )
        summary = {
            "league_id": league_players["league_id"][0].as_py(),
            "total_points": sum(player["total_points"] for player in squad),
            "total_cost": sum(player["now_cost"] for player in squad),
            "player_ids": sorted(player["player_id"] for player in squad),
        }
        return pa.Table.from_pylist([summary] if squad else [], RESULT_SCHEMA)

    return candidates.groupBy("league_id").applyInArrow(
        solve_league, from_arrow_schema(RESULT_SCHEMA)
    )
