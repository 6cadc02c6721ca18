"""Tests for toxicity and quality scoring. The insults and corrupted texts are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from pitchledger.llm import queries
from pitchledger.llm.documents import sample_labels
from pitchledger.llm.quality_ranker import (
    fit_bradley_terry,
    fit_ranker,
    filter_by_quality_score,
    build_preference_pairs,
    quantile_threshold,
    score_quality,
)
from pitchledger.llm.recipe import load_training_labels
from pitchledger.llm.subword_model import build_subword_bags, train
from pitchledger.llm.tables import read_table
from pitchledger.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    labels,
    random_text,
    add_conflicting_columns,
)
from tests.support import assert_rows

EDGE_CASE_ROWS = [
    *EDGE_CASE_TEXTS,
    LONG_TEXT,
    *({"doc_id": doc_id, "text": "one"} for doc_id in (None, 5000, 5000)),
]
EDGE_CASE_LABELS = [(None, 1), (0, None), (1, 7), (123_456, 1)]


def make_toxicity_corpus():
    rng = random.Random(5)
    toxic_labels = [doc_id % 4 == 0 for doc_id in range(240)]
    insults = [
        rng.choice([" blockheaded", " nincompoop"]) * 2 * is_toxic
        for is_toxic in toxic_labels
    ]
    return [
        random_text(rng, rng.randint(30, 90)) + insult for insult in insults
    ], np.array(toxic_labels, int)


def make_quality_corpus():
    rng = random.Random(6)
    corruptions = (
        str.upper,
        lambda text: text.replace(" ", "## "),
        lambda text: text[:20] * 30,
    )
    texts = [random_text(rng, rng.randint(20, 200)) for _ in range(200)]
    return [rng.choice(corruptions)(text) for text in texts[:40]] + texts[40:], [
        0
    ] * 40 + [1] * 160


def test_toxicity_model_generalizes_to_unseen_misspellings():
    texts, toxic_labels = make_toxicity_corpus()
    model = train(pa.array(texts), toxic_labels)
    context = random_text(random.Random(7), 20)
    scores = model.score(
        pa.array(
            [f"{context} {word}" for word in ("Blockheadd!", "nincompooop", "harmless")]
        )
    )
    assert (scores >= 0.5).tolist() == [True, True, False]


def test_gradient_scatter_is_transpose_of_mean_pooling():
    bags = build_subword_bags(pa.array(EDGE_CASE_TEXTS))
    bags = bags._replace(buckets=bags.buckets % 50)
    bucket_weights = np.arange(50.0)
    text_gradients = np.arange(len(EDGE_CASE_TEXTS)) - 3.0
    assert bags.average(bucket_weights) @ text_gradients == pytest.approx(
        bags.spread(text_gradients, 50) @ bucket_weights
    )


def test_toxicity_score_depends_only_on_full_text_for_edge_case_rows(spark):
    texts, toxic_labels = make_toxicity_corpus()
    toxic_suffix_row = {"doc_id": -1, "text": LONG_TEXT + " nincompoop" * 20_000}
    docs_df = add_conflicting_columns(
        documents(spark, [*texts, *EDGE_CASE_ROWS, toxic_suffix_row])
    )
    model = fit_toxicity_model(
        docs_df,
        labels(spark, [*enumerate(toxic_labels.tolist()), (4, 1), *EDGE_CASE_LABELS]),
        max_examples=100,
    )
    scored_rows = score_toxicity(docs_df, model).collect()
    assert [row.score for row in scored_rows] == pytest.approx(
        [model.score(pa.array([row.text], pa.string()))[0] for row in docs_df.collect()]
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert [row.doc_id for row in scored_rows if row.predicted] == [
        *np.flatnonzero(toxic_labels),
        -1,
    ]


@pytest.mark.parametrize("known", [[], [(0, 0), (3, 0)]])
def test_classifiers_reject_nothing_when_a_class_is_missing(spark, known):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    empty_df = documents(spark, [])
    model = fit_toxicity_model(docs_df, labels(spark, known))
    ranker = fit_ranker(docs_df, build_preference_pairs(labels(spark, known)))
    assert {row.predicted for row in score_toxicity(docs_df, model).collect()} == {0}
    assert {row.predicted for row in score_quality(docs_df, ranker).collect()} == {1}
    assert (
        score_toxicity(empty_df, model).collect()
        == score_quality(empty_df, ranker).collect()
        == []
    )


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0])
    left, right = rng.normal(size=(2, 20_000, 3))
    left_wins = (rng.logistic(size=20_000) < (left - right) @ weights)[:, None]
    ranker = fit_bradley_terry(
        np.where(left_wins, left, right), np.where(left_wins, right, left)
    )
    assert ranker.weights == pytest.approx(weights, abs=0.08) and abs(ranker.par) < 0.1


def test_quantile_threshold_does_not_split_ties():
    strengths = np.array([-4.0, 1.0, 2.0])
    counts = np.array([10, 60, 30])
    assert [
        quantile_threshold(strengths, counts, quantile)
        for quantile in (0, 0.1, 0.3, 0.6, 1)
    ] == [-4.5, -1.5, -1.5, 1.5, 2.5]


def test_ranker_rejects_unseen_low_quality_docs_and_keeps_clean_docs(spark):
    texts, quality_labels = make_quality_corpus()
    docs_df = add_conflicting_columns(documents(spark, [*texts, *EDGE_CASE_ROWS]))
    ranker = fit_ranker(
        docs_df,
        build_preference_pairs(
            labels(spark, [*list(enumerate(quality_labels))[::2], *EDGE_CASE_LABELS])
        ),
    )
    scored_rows = score_quality(docs_df, ranker, pass_mark=0.3).collect()
    assert len(scored_rows) == len(texts) + len(EDGE_CASE_ROWS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    predictions = {row.doc_id: row.predicted for row in scored_rows}
    assert [predictions[doc_id] for doc_id in range(len(texts))] == quality_labels
    assert_rows(
        filter_by_quality_score(docs_df, ranker),
        [tuple(row) for row in docs_df.collect() if predictions[row.doc_id]],
    )

    clean_df = documents(spark, texts[40:])
    assert filter_by_quality_score(clean_df, ranker).count() == 160
    assert filter_by_quality_score(
        clean_df, ranker, reject_share=0.25
    ).count() == pytest.approx(120, abs=2)


def test_training_sample_is_capped_and_excludes_held_out_labels(spark, data_dir):
    train_labels_df = load_training_labels(spark, data_dir, "toxic")
    assert train_labels_df.where("crc32(string(doc_id)) % 5 = 0").count() == 0
    assert_rows(
        sample_labels(train_labels_df, 20).groupBy("label").count(), [(0, 20), (1, 20)]
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_accuracy_per_class(spark, data_root, query, label):
    input_dir = str(data_root / "sf0.1")
    held_out = (
        query(spark, input_dir)
        .where("held_out")
        .join(read_table(spark, input_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert (held_out.predicted == held_out[label]).groupby(
        held_out[label]
    ).mean().min() > 0.9
