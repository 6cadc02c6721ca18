"""Test analytics not covered by a SQL spec against brute-force results or their documented error bounds."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import combinations, product
from random import Random

import pytest

from pitchledger.analytics import queries
from pitchledger.analytics.budget import SQUAD_QUOTAS, best_budget_squad
from pitchledger.analytics.fixtures import compute_elo_ratings
from pitchledger.analytics.sketches import (
    distinct_buyers,
    most_bought,
    ownership_quantiles,
)
from pitchledger.analytics.transfers import replacement_chains
from pitchledger.sources.tables import read_table
from pitchledger.specs import load_spec_sql
from tests.support import (
    assert_matches_sql,
    assert_rows,
    run_duckdb,
    collect_sorted_rows,
    table,
)


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_elo_ratings_match_reference_implementation(spark, request, folder):
    folder = request.getfixturevalue(folder)
    finished_matches_sql = f"""
        SELECT event, home, away, score.home - score.away AS margin FROM ({load_spec_sql("latest_matches")})
        WHERE finished AND home != away AND margin IS NOT NULL AND event IS NOT NULL"""
    matches = collect_sorted_rows(run_duckdb(folder, finished_matches_sql))
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    for gameweek in sorted({match[0] for match in matches}):
        deltas_by_team = defaultdict(list)
        for _, home, away, margin in (
            match for match in matches if match[0] == gameweek
        ):
            outcome = 1 if margin > 0 else 0.5 if margin == 0 else 0
            delta = 20 * (
                outcome - 1 / (1 + 10 ** ((ratings[away] - ratings[home]) / 400))
            )
            deltas_by_team[home].append(delta)
            deltas_by_team[away].append(-delta)
        for team, deltas in deltas_by_team.items():
            ratings[team] += sum(deltas)
            expected.append((team, gameweek, len(deltas), ratings[team]))
    assert_rows(
        compute_elo_ratings(read_table(spark, folder, "fixture_snapshots")), expected
    )


@pytest.mark.parametrize(("folder", "short_log"), [("data_dir", 20), ("odd_dir", 0)])
def test_replacement_chains_match_spec_for_long_transfer_logs(
    spark, request, folder, short_log
):
    folder = request.getfixturevalue(folder)
    chains = replacement_chains(
        read_table(spark, folder, "transfer_snapshots"), short_log
    )
    assert_matches_sql(chains, folder, load_spec_sql("replacement_chains"))


def test_best_squad_maximizes_points_and_breaks_ties_by_lowest_cost(spark):
    rng = Random(4)
    quotas = {"GK": 1, "DEF": 3}
    budget = 14
    players = [
        {
            "id": 100 * league + index,
            "league_id": league,
            "element_type": rng.choice([1, 2, 2, 2, 7, None]),
            "now_cost": rng.choice([0, None, 2, 3, 3, 3, 4, 6, 20]),
            "total_points": rng.choice([None, -3, 0, 1, 2, 2, 5]),
        }
        for league in range(30)
        for index in range(8 + league)
    ]
    players_by_id = {player["id"]: player for player in players}

    def score_squad(squad):
        return sum(player["total_points"] for player in squad), -sum(
            player["now_cost"] for player in squad
        )

    expected = {}
    for league in range(30):
        eligible = [
            p
            for p in players
            if p["league_id"] == league
            and p["now_cost"]
            and p["total_points"] is not None
        ]
        keepers, defenders = (
            [p for p in eligible if p["element_type"] == position_id]
            for position_id in (1, 2)
        )
        squad_scores = [
            score_squad([keeper, *defense])
            for keeper, defense in product(keepers, combinations(defenders, 3))
        ]
        if feasible_scores := [score for score in squad_scores if -score[1] <= budget]:
            expected[league] = max(feasible_scores)

    positions = table(
        spark,
        "element_types",
        [
            {"id": 1, "singular_name_short": "GK"},
            {"id": 2, "singular_name_short": "DEF"},
        ],
    )
    actual = collect_sorted_rows(
        best_budget_squad(
            table(spark, "player_snapshots", players * 2), positions, quotas, budget
        )
    )
    assert 10 < len(expected) < 30
    assert {league: (points, -cost) for league, points, cost, _ in actual} == expected
    for league, _, _, player_ids in actual:
        squad = [players_by_id[player_id] for player_id in set(player_ids)]
        assert score_squad(squad) == expected[league] and sorted(
            player["element_type"] for player in squad
        ) == [1, 2, 2, 2]


def test_full_squads_satisfy_quota_and_budget_constraints(spark, data_dir):
    players_sql = f"SELECT id, league_id, element_type, now_cost, total_points FROM ({load_spec_sql('newest_players')})"
    players_by_id = {
        row[0]: row[1:]
        for row in collect_sorted_rows(run_duckdb(data_dir, players_sql))
    }
    squads = collect_sorted_rows(queries.best_budget_squad(spark, data_dir))
    assert squads
    for league, points, cost, player_ids in squads:
        leagues, positions, costs, scores = zip(
            *(players_by_id[player_id] for player_id in set(player_ids))
        )
        assert [positions.count(position_id) for position_id in (1, 2, 3, 4)] == list(
            SQUAD_QUOTAS.values()
        )
        assert (set(leagues), sum(scores), sum(costs)) == (
            {league},
            points,
            cost,
        ) and cost <= 1000


def test_distinct_buyer_estimates_ignore_duplicates_and_stay_within_error_bound(spark):
    purchases = spark.range(120_000).selectExpr(
        "string(id div 2) AS entry_id",
        "nullif(bigint(log2(id + 1)), 3) AS element_in",
        "nullif(id % 4, 3) AS event",
    )
    exact_counts_df = spark.sql(
        """SELECT element_in, if(event IS NULL, 'season', 'gameweek'), coalesce(event, 0), count(DISTINCT entry_id)
           FROM {purchases} GROUP BY element_in, ROLLUP (event)""",
        purchases=purchases.dropna(),
    )
    expected = {row[:3]: row[3] for row in collect_sorted_rows(exact_counts_df)}
    actual = {
        row[:3]: row[3]
        for row in collect_sorted_rows(distinct_buyers(purchases.union(purchases)))
    }
    assert actual.keys() == expected.keys()
    assert all(
        abs(actual[group] - count) <= 0.05 * count for group, count in expected.items()
    )


def test_quantiles_are_input_values_within_rank_error_bound(spark):
    players = spark.range(30_003).selectExpr(
        "id",
        "DATE'2024-01-01' AS snapshot_date",
        "CASE WHEN id < 30000 THEN 1 WHEN id < 30002 THEN 2 END AS element_type",
        "if(id = 30001, 'n/a', string(1 + id * 7919 % 30000)) AS selected_by_percent",
    )
    large_group, singleton_group = collect_sorted_rows(
        ownership_quantiles(players.union(players))
    )
    assert (
        singleton_group[1:] == (2, 1, 1.0, 1.0, 1.0, 1.0) and large_group[2] == 30_000
    )
    for rank, probability in zip(large_group[3:], (0.25, 0.5, 0.9, 0.99), strict=True):
        assert (
            rank == math.floor(rank)
            and abs(rank - probability * 30_000) <= 0.005 * 30_000
        )


def test_most_bought_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    player_id_expr = "CASE WHEN share < 300 THEN -1 WHEN share < 305 THEN -2 WHEN share < 308 THEN -3 ELSE id END"
    transfers = spark.range(100_000).selectExpr(
        "string(id) AS entry_id",
        "DATE'2024-01-01' AS snapshot_date",
        "1L AS event",
        "id % 1000 AS share",
        f"{player_id_expr} AS element_in",
    )
    actual = {
        player_id: (count, total)
        for _, player_id, count, total in collect_sorted_rows(
            most_bought(transfers.union(transfers))
        )
    }
    assert actual == {
        -1: (pytest.approx(30_000, abs=100), 100_000),
        -2: (pytest.approx(500, abs=100), 100_000),
    }
