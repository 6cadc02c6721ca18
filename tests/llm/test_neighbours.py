from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from pitchledger.llm import queries
from pitchledger.llm.hilbert import fit_curves, hilbert_keys
from pitchledger.llm.neighbours import nearest_neighbours
from pitchledger.llm.tables import SCHEMAS, read_table
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_rows, make_df


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def recall_against_brute_force(result_rows, vectors, k):
    """Compute recall@k against exact search, assuming IDs are row indices and every 50th vector is a query."""
    vectors = l2_normalize(np.array(vectors, np.float32).astype(float))
    hits = []
    for query_id in range(0, len(vectors), 50):
        similarities = (vectors * vectors[query_id]).sum(axis=1)
        similarities[query_id] = -2
        neighbours = sorted(
            (row for row in result_rows if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in neighbours] == pytest.approx(
            [similarities[row.vec_id] for row in neighbours], abs=1e-12
        )
        hits += [
            row.vec_id in np.argsort(-similarities, kind="stable")[:k]
            for row in neighbours
        ]
    return np.mean(hits)


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_curve_positions_are_uniform_despite_duplicate_vectors():
    rng = np.random.default_rng(0)
    vectors = l2_normalize(
        np.vstack([rng.normal(size=(4000, 16)), np.ones((2000, 16))])
    )
    positions = fit_curves(vectors[::5], 3, seed=0).places(
        vectors, rng.random(len(vectors))
    )
    assert all(np.histogram(curve, 20, (0, 1))[0].max() < 450 for curve in positions.T)


def test_recall_on_embeddings_table(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    vectors = [
        row.embedding
        for row in read_table(spark, input_dir, "embeddings")
        .orderBy("vec_id")
        .collect()
    ]
    assert (
        recall_against_brute_force(
            queries.nearest_embeddings(spark, input_dir).collect(), vectors, 5
        )
        >= 0.9
    )


def test_recall_with_limited_probes_and_many_duplicates(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(15_000, 6)) @ rng.normal(size=(6, 24))
    vectors[::3] = vectors[0]
    vectors_df = make_df(spark, SCHEMAS["embeddings"], enumerate(vectors.tolist()))
    neighbours_df = nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 50 = 0"),
        5,
        n_curves=4,
        max_landmarks=500,
        max_probes=60,
    )
    assert recall_against_brute_force(neighbours_df.collect(), vectors, 5) >= 0.9


def test_handles_edge_case_vectors_ties_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (0, [1, 0]),
        (7, [2, 0]),
        (7, [2, 0]),
        (3, [4]),
        (5, [-1, 0]),
        (6, [0, 1e-40]),
        (6, [-3e38, 0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("inf"), 0],
    ]
    rows = [
        *valid_rows,
        (None, [1, 0]),
        *((50 * i, vector) for i, vector in enumerate(invalid_vectors, 1)),
    ]
    vectors_df = add_conflicting_columns(make_df(spark, SCHEMAS["embeddings"], rows))
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 50 = 0"), 5
    )
    assert_rows(
        neighbours_df, [(0, 1, 3, 1.0), (0, 2, 7, 1.0), (0, 3, 6, 0.0), (0, 4, 5, -1.0)]
    )


def test_single_vector_or_empty_input_returns_no_neighbours(spark):
    single_df, empty_df = (
        make_df(spark, SCHEMAS["embeddings"], rows) for rows in ([(0, [1.0])], [])
    )
    for vectors_df, queries_df in (
        (single_df, single_df),
        (single_df, empty_df),
        (empty_df, single_df),
    ):
        assert nearest_neighbours(vectors_df, queries_df, 5).collect() == []
