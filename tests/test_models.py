"""Tests for the models on holdout data and on insufficient or degenerate training data."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchledger.models import forecasts, queries, recommendations
from pitchledger.models.learning import classify, fit_predict_ridge
from pitchledger.models.recommendations import recommend
from pitchledger.models.styles import STYLE_FEATURES, cluster_player_styles
from pitchledger.sources.tables import read_table
from pitchledger.specs import load_spec_sql
from tests.support import assert_rows, run_duckdb, make_df, collect_sorted_rows, table

HOLDOUT_DAYS_SQL = f"""
    SELECT *, lead(now_cost) OVER w AS next_cost, lead(ownership_pct) OVER w - ownership_pct AS next_change
    FROM ({load_spec_sql("player_days")}) WINDOW w AS (PARTITION BY id ORDER BY snapshot_date)
    QUALIFY snapshot_date >= max(snapshot_date) OVER () - 11"""
GAMEWEEK_EXAMPLES_SQL = f"""
    WITH calendar AS ({load_spec_sql("gameweek_days")}), closing AS (
        SELECT id, gameweek, last(event_points ORDER BY snapshot_date) AS points
        FROM player_snapshots JOIN calendar USING (snapshot_date) GROUP BY ALL)
    SELECT c.*, c.gameweek >= (SELECT max(gameweek) - 1 FROM calendar) AS held_out
    FROM closing c JOIN closing p ON p.id = c.id AND p.gameweek = c.gameweek - 1 WHERE c.points IS NOT NULL"""


def area_under_curve(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_price_change_probabilities_meet_auc_threshold(spark, request, folder):
    result = queries.price_change_model(
        spark, request.getfixturevalue(folder)
    ).toArrow()
    expected_sql = f"""
        SELECT id, snapshot_date, sign(next_cost - now_cost)
        FROM ({HOLDOUT_DAYS_SQL}) WHERE now_cost > 0 AND next_cost > 0"""
    assert_rows(
        result.select([0, 1, 2]),
        run_duckdb(request.getfixturevalue(folder), expected_sql),
    )
    scored = result.to_pandas()
    assert (
        (scored.p_rise >= 0)
        & (scored.p_fall >= 0)
        & (scored.p_rise + scored.p_fall <= 1)
    ).all()
    if folder == "data_dir":
        assert area_under_curve(scored.p_rise, scored.outcome == 1) >= 0.9
        assert area_under_curve(scored.p_fall, scored.outcome == -1) >= 0.9


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_ownership_forecast_beats_no_change_baseline(spark, request, folder):
    result = queries.ownership_forecast(
        spark, request.getfixturevalue(folder)
    ).toArrow()
    expected_sql = f"SELECT id, snapshot_date, next_change FROM ({HOLDOUT_DAYS_SQL}) WHERE next_change IS NOT NULL"
    assert_rows(
        result.select([0, 1, 2]),
        run_duckdb(request.getfixturevalue(folder), expected_sql),
    )
    scored = result.to_pandas()
    assert np.isfinite(scored.predicted_chg).all()
    if folder == "data_dir":
        assert ((scored.predicted_chg - scored.actual_chg) ** 2).mean() <= 0.7 * (
            scored.actual_chg**2
        ).mean()


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_points_forecast_beats_training_mean_baseline(spark, request, folder):
    result = queries.next_gameweek_points_model(
        spark, request.getfixturevalue(folder)
    ).toArrow()
    examples = collect_sorted_rows(
        run_duckdb(request.getfixturevalue(folder), GAMEWEEK_EXAMPLES_SQL)
    )
    assert_rows(
        result.select([0, 1, 2]), [example[:3] for example in examples if example[3]]
    )
    scored = result.to_pandas()
    assert np.isfinite(scored.predicted_points).all()
    if folder == "data_dir":
        train_mean = np.mean([example[2] for example in examples if not example[3]])
        mse = ((scored.predicted_points - scored.actual_points) ** 2).mean()
        assert mse <= 0.9 * ((train_mean - scored.actual_points) ** 2).mean()


@pytest.mark.parametrize(
    "forecast", [forecasts.price_change_chances, forecasts.ownership_forecast]
)
def test_future_data_does_not_leak_into_predictions(spark, data_root, forecast):
    players = read_table(spark, str(data_root / "sf0.001"), "player_snapshots")
    (cutoff,) = players.selectExpr("max(snapshot_date) - 11").first()
    perturbations = {
        "now_cost": "now_cost * 2",
        "selected_by_percent": "selected_by_percent || '9'",
        "transfers_in_event": "id",
    }
    perturbed_players = players.withColumns(
        {
            name: F.expr(f"if(snapshot_date > '{cutoff}', {value}, {name})")
            for name, value in perturbations.items()
        }
    )
    before, after = (
        {
            row[0]: row[3:]
            for row in collect_sorted_rows(forecast(history))
            if row[1] == cutoff
        }
        for history in (players, perturbed_players)
    )
    assert len(before.keys() & after.keys()) > 10
    assert all(
        after[player] == pytest.approx(before[player], abs=1e-6)
        for player in before.keys() & after.keys()
    )


def test_two_days_of_history_give_neutral_predictions(spark):
    rows = [
        {"id": 1, "day": n, "now_cost": 40 + n, "selected_by_percent": str(n)}
        for n in (1, 2)
    ]
    players = table(spark, "player_snapshots", rows)
    assert_rows(
        forecasts.ownership_forecast(players).select("actual_chg", "predicted_chg"),
        [(1.0, 0.0)],
    )
    assert_rows(
        forecasts.price_change_chances(players).select("outcome", "p_rise", "p_fall"),
        [(1, 1 / 3, 1 / 3)],
    )


def test_models_fit_on_small_training_set(spark):
    examples = spark.range(6).selectExpr(
        "id * 1e7D AS x", "id * 2D AS y", "id < 4 AS trains", "id >= 4 AS scored"
    )
    assert sorted(
        row.prediction for row in fit_predict_ridge(examples, ["x"], "y").collect()
    ) == pytest.approx([8, 10], abs=0.05)
    classified = classify(
        examples.selectExpr("*", "int(y > 3) AS label"), ["x"], "label", 2
    ).collect()
    assert all(row.chances[1] > 0.9 for row in classified)


def test_rise_probability_is_zero_when_history_has_no_rises(spark):
    rows = [
        {"id": player, "day": n, "now_cost": 90 - n // 3}
        for player in range(5)
        for n in range(1, 30)
    ]
    scored = forecasts.price_change_chances(
        table(spark, "player_snapshots", rows)
    ).toPandas()
    # Prices fall every third day, so the probability is 0 right after a fall and 0.5 on the other days.
    assert (scored.p_rise == 0).all() and set(scored.p_fall.round(2)) == {0, 0.5}
    assert (scored.p_fall[scored.outcome == -1].round(2) == 0.5).all()


def test_style_clusters_have_low_within_cluster_variance(spark, data_dir):
    features_sql = f"SELECT player_id, {', '.join(STYLE_FEATURES)} FROM ({load_spec_sql('newest_players')}) WHERE minutes >= 180"
    features = (
        run_duckdb(data_dir, features_sql)
        .to_pandas()
        .dropna()
        .set_index("player_id")
        .sort_index()
    )
    clusters = (
        queries.player_style_clusters(spark, data_dir)
        .toPandas()
        .set_index("player_id")
        .sort_index()
        .cluster
    )
    scaled = (features - features.mean()) / features.std(ddof=0)
    assert clusters.index.equals(features.index) and set(clusters) == set(range(6))
    assert (
        (scaled - scaled.groupby(clusters).transform("mean")) ** 2
    ).sum().sum() <= 0.3 * (scaled**2).sum().sum()


def test_players_with_identical_features_share_cluster(spark):
    rows = [
        {"id": player, "minutes": 180, **dict.fromkeys(STYLE_FEATURES, "0.1")}
        for player in range(3)
    ]
    rows.append({**rows[0], "id": 9, STYLE_FEATURES[0]: "n/a"})
    assert_rows(
        cluster_player_styles(table(spark, "player_snapshots", rows)),
        [(0, 0), (1, 0), (2, 0)],
    )


def test_recommendations_beat_popularity_baseline(spark, data_root):
    folder = str(data_root / "sf0.1")
    train = defaultdict(set)
    holdout = defaultdict(set)
    holdings_sql = "SELECT DISTINCT entry_id, element, event < max(event) OVER () - 1 FROM pick_snapshots"
    for entry, player, is_train in collect_sorted_rows(
        run_duckdb(folder, holdings_sql)
    ):
        (train if is_train else holdout)[entry].add(player)
    owner_counts = Counter(player for players in train.values() for player in players)
    by_popularity = sorted(
        owner_counts, key=lambda player: (-owner_counts[player], player)
    )
    baseline_hits = sum(
        len(
            holdout[entry].intersection(
                [p for p in by_popularity if p not in train[entry]][:10]
            )
        )
        for entry in train
    )

    recommended = defaultdict(dict)
    for entry, rank, player in collect_sorted_rows(
        queries.transfer_recommendations(spark, folder)
    ):
        recommended[entry][player] = rank
    assert recommended.keys() == train.keys()
    assert all(
        sorted(ranks.values()) == list(range(1, 11)) and train[entry].isdisjoint(ranks)
        for entry, ranks in recommended.items()
    )
    assert (
        sum(
            len(holdout[entry].intersection(ranks))
            for entry, ranks in recommended.items()
        )
        >= 2 * baseline_hits
    )


def test_recommends_all_unowned_players_when_fewer_than_limit(spark):
    holdings = make_df(
        spark,
        "entry_id string, element bigint",
        [("a", 1), ("a", 1), ("b", 1), ("b", 3), ("c", 2), ("d", 2)],
    )
    assert_rows(
        recommend(holdings).where("entry_id < 'd'"),
        [("a", 1, 3), ("a", 2, 2), ("b", 1, 2), ("c", 1, 1), ("c", 2, 3)],
    )


def test_recommendations_match_brute_force_association_rules(spark):
    rng = np.random.default_rng(0)
    baskets = {
        str(entry): set((rng.zipf(1.3, 5) % 90).tolist()) for entry in range(150)
    }
    owner_counts = Counter(player for basket in baskets.values() for player in basket)
    pair_counts = Counter(
        (owned, other)
        for basket in baskets.values()
        for owned in basket
        for other in basket
    )
    expected = []
    for entry, basket in baskets.items():
        ranked = sorted(
            (
                -max(
                    pair_counts[owned, p] / (owner_counts[owned] + 1)
                    for owned in basket
                ),
                -owner_counts[p],
                p,
            )
            for p in owner_counts.keys() - basket
        )
        expected += [
            (entry, rank, candidate[2]) for rank, candidate in enumerate(ranked[:3], 1)
        ]
    holdings = [
        (entry, player) for entry, basket in baskets.items() for player in basket
    ]
    assert_rows(
        recommend(make_df(spark, "entry_id string, element bigint", holdings), limit=3),
        expected,
    )


def test_task_count_scales_with_pairs_without_changing_recommendations(
    spark, monkeypatch
):
    n_tasks = 2 * spark.sparkContext.defaultParallelism
    holdings = spark.range(100 * n_tasks).selectExpr(
        "string(id DIV 5) AS entry_id", "id % 47 AS element"
    )
    expected = collect_sorted_rows(recommend(holdings))
    monkeypatch.setattr(recommendations, "PAIRS_PER_TASK", 100 * (5 + 10))
    recommended = recommend(holdings)
    assert len(recommended.inputFiles()) == n_tasks
    assert_rows(recommended, expected)
