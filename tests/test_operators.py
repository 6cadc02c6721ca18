"""Tests for the generic operators against brute-force results, with thresholds low enough to run distributed paths."""

from __future__ import annotations
from random import Random

import pytest
from pitchledger.operators.graphs import connected_components, find_roots, page_rank
from pitchledger.operators.joins import as_of_join, salted_join
from pitchledger.operators.ordering import (
    add_running_extreme,
    add_global_row_number,
    rank_by_score,
)
from tests.support import assert_rows, make_df, instant, settings


def expected_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@pytest.fixture(scope="module")
def sets():
    """Return item sets by ID: random variants of templates with a common prefix, plus tiny and oversized sets."""
    rng = Random(5)
    templates = [list(range(3)) + rng.sample(range(3, 60), 12) for _ in range(3)]
    variants = [
        set(
            rng.sample(rng.choice(templates), rng.randint(11, 15))
            + rng.sample(range(60), rng.randint(0, 3))
        )
        for _ in range(70)
    ]
    oversized = [
        {*templates[0], *range(200, 206)},
        set(range(100, 400)),
        set(range(101, 401)),
    ]
    return dict(
        enumerate(
            [*variants, {1}, {1}, {1, 2}, {1, 2, 3}, set(range(100, 115)), *oversized]
        )
    )


def make_sets_df(spark, sets):
    return make_df(
        spark,
        "id bigint, items array<bigint>",
        [(key, sorted(items)) for key, items in sets.items()],
    )


def test_connected_components_handles_long_paths_with_random_ids(spark):
    nodes = Random(2).sample(range(300), 120)
    edges = [
        *zip(nodes[:89], nodes[1:90]),
        *((nodes[90], leaf) for leaf in nodes[91:]),
        (nodes[0], nodes[1]),
    ]
    assert_rows(
        connected_components(make_df(spark, "a bigint, b bigint", edges)),
        expected_components(edges).items(),
    )


def test_roots_are_found_at_any_depth(spark):
    parents = [(0, None), (500, None), *((node, node - 1) for node in range(1, 200))]
    expected = [(500, 500, 0), *((node, 0, node) for node in range(200))]
    assert_rows(
        find_roots(make_df(spark, "node bigint, parent bigint", parents)), expected
    )


@pytest.mark.parametrize("steps", [1, 20])
def test_page_rank_matches_reference_implementation(spark, steps):
    edges = [
        (1, 2, 3),
        (1, 3, 1),
        (2, 3, 1),
        (3, 1, 2),
        (3, 4, 5),
        (5, 1, 1),
        (6, 7, 1),
    ]
    nodes = range(1, 8)
    weight_in = {
        node: sum(weight for _, target, weight in edges if target == node)
        for node in nodes
    }
    weight_out = {
        node: sum(weight for source, _, weight in edges if source == node)
        for node in nodes
    }
    scores = dict.fromkeys(nodes, 1 / 7)
    for _ in range(steps):
        dangling_mass = sum(scores[node] for node in nodes if not weight_out[node])
        inflow = {
            node: sum(
                scores[a] * weight / weight_out[a]
                for a, b, weight in edges
                if b == node
            )
            for node in nodes
        }
        scores = {
            node: 0.15 / 7 + 0.85 * (inflow[node] + dangling_mass / 7) for node in nodes
        }
    ranked = page_rank(
        make_df(spark, "source bigint, target bigint, weight bigint", edges),
        steps,
        0.85,
    )
    assert_rows(
        ranked,
        [(node, weight_in[node], weight_out[node], scores[node]) for node in nodes],
    )


def test_global_row_numbers_are_consecutive_across_range_partitions(spark):
    names = [None, *(f"n{number}" for number in range(500))]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered = add_global_row_number(
            make_df(spark, "name string", [(name,) for name in names]),
            ["name"],
            "number",
        )
        assert_rows(numbered, enumerate([None, *sorted(names[1:])], 1))


def test_ties_share_rank_and_next_rank_is_skipped(spark):
    scores = make_df(
        spark, "league string, score bigint", [("a", 9), ("a", 9), ("a", -1), (None, 2)]
    )
    expected = [
        ("a", 9, 1, 3, 9),
        ("a", 9, 1, 3, 9),
        ("a", -1, 3, 3, 9),
        (None, 2, 1, 1, 2),
    ]
    assert_rows(rank_by_score(scores, ["league"], "score"), expected)


@pytest.mark.parametrize("backwards", [False, True])
def test_running_extreme_propagates_across_blocks(spark, backwards):
    rng = Random(3)
    rows = [
        (rng.randint(1, 2), step, rng.choice([None, None, rng.randint(0, 99)]))
        for step in range(150)
    ]

    def compute_extreme(key, step):
        window_values = [
            value
            for row_key, row_step, value in rows
            if row_key == key
            and value is not None
            and (row_step > step if backwards else row_step < step)
        ]
        return (min if backwards else max)(window_values, default=None)

    series = make_df(spark, "key bigint, step bigint, value bigint", rows)
    result = add_running_extreme(
        series, ["key"], ["step"], "step div 4", "value", "best", backwards
    )
    assert_rows(
        result.select("key", "step", "best"),
        [(key, step, compute_extreme(key, step)) for key, step, _ in rows],
    )


def test_as_of_join_matches_latest_row_with_unbounded_lookback(spark):
    history = make_df(
        spark,
        "id bigint, since timestamp, serial bigint",
        [(1, instant(2), 1), (1, instant(9), 2), (1, instant(9), 3)],
    )
    expected = [
        (1, instant(2, 5), None),
        (1, instant(2), 1),
        (1, instant(9, 5), 1),
        (1, instant(9), 3),
        (1, instant(9000), 3),
        (2, instant(9), None),
    ]
    probes = make_df(spark, "id bigint, asked timestamp", [row[:2] for row in expected])
    assert_rows(
        as_of_join(probes, history, "id", "asked", ["since", "serial"]).drop("since"),
        expected,
    )


def test_salted_join_matches_plain_join(spark):
    left = spark.range(40).selectExpr("id % 3 AS key", "id AS a")
    right = spark.range(50).selectExpr("id % 4 AS key", "id AS b")
    assert_rows(
        salted_join(left, right, ["key"], "1 + 3 * key", "b"), left.join(right, "key")
    )
