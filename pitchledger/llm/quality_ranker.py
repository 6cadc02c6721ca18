"""Rank documents by quality from pairwise preferences and filter them at a quantile threshold.

In the Bradley-Terry model, one document is preferred to another with probability sigmoid(strength difference).
Strength is linear in the text's style features, so the fit is a logistic regression on feature differences.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.llm.batches import segments_to_list_array
from pitchledger.llm.documents import (
    DOC_KEY,
    checkpoint_with_small_batches,
    hash_sample,
    key_columns,
    map_column,
    sample_labels,
    join_texts,
    remove_documents,
)
from pitchledger.llm.style_features import extract_style_features
from pitchledger.runtime import checkpoint

NEWTON_STEPS = 25
# Quantisation step for strengths. Features and weights are bounded, so the strength histogram has a bounded size.
STRENGTH_STEP = 2.0**-10


class Ranker(NamedTuple):
    """A linear Bradley-Terry model, offset by `par` so a document of strength 0 is equally likely to win or lose."""

    weights: np.ndarray
    par: float

    def strengths(self, texts: pa.Array) -> np.ndarray:
        return (
            np.round(
                (extract_style_features(texts) @ self.weights - self.par)
                / STRENGTH_STEP
            )
            * STRENGTH_STEP
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def fit_bradley_terry(
    winner_features: np.ndarray, loser_features: np.ndarray, l2_penalty: float = 1e-4
) -> Ranker:
    """Minimise the L2-regularised logistic loss of `winner_features - loser_features` by Newton's method."""
    differences = winner_features - loser_features
    weights = np.zeros(winner_features.shape[1])
    ridge = l2_penalty * max(len(differences), 1)
    for _ in range(NEWTON_STEPS):
        residuals = _sigmoid(-differences @ weights)
        hessian = (
            differences.T * residuals * (1 - residuals)
        ) @ differences + ridge * np.eye(len(weights))
        weights += np.linalg.solve(hessian, residuals @ differences - ridge * weights)

    winner_strengths = winner_features @ weights
    loser_strengths = loser_features @ weights
    baseline, step = 0.0, np.abs(weights).sum()
    while step > STRENGTH_STEP:
        step /= 2
        baseline += step * np.sign(
            _sigmoid(loser_strengths - baseline).sum()
            - _sigmoid(baseline - winner_strengths).sum()
        )
    return Ranker(weights, float(baseline))


def build_preference_pairs(
    labels: DataFrame, max_examples: int = 5000, min_pairs_per_doc: int = 8
) -> DataFrame:
    """Build `winner` (`label` 1) and `loser` (`label` 0) pairs from at most `max_examples` ids per label.

    Each sampled id appears in at least `min_pairs_per_doc` random pairs. The result is empty unless both labels occur.
    """
    sample = sample_labels(labels, max_examples).toArrow().sort_by("doc_id")
    positives, negatives = (
        sample.filter(pc.field("label") == label)["doc_id"] for label in (1, 0)
    )
    n_pairs = (
        min_pairs_per_doc * max(len(positives), len(negatives))
        if len(positives) and len(negatives)
        else 0
    )
    permute = np.random.default_rng(0).permutation
    pairs = {
        side: ids.take(permute(n_pairs) % len(ids))
        for side, ids in (("winner", positives), ("loser", negatives))
    }
    return labels.sparkSession.createDataFrame(pa.table(pairs))


def _extract_features(texts: pa.Array) -> dict[str, pa.Array]:
    features = extract_style_features(texts)
    return {
        "features": segments_to_list_array(
            features.ravel(), np.arange(len(texts) + 1) * features.shape[1]
        )
    }


def fit_ranker(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = 50_000
) -> Ranker:
    """Fit a ranker on a sample of at most `max_pairs` `preferences`, whose `winner` and `loser` are ids in `docs`.

    Pairs with a null or unknown id are ignored, and duplicate pairs each count. With no pairs, all strengths are 0.
    """
    pairs = checkpoint(
        hash_sample(preferences.select("winner", "loser"), max_pairs, "winner", "loser")
    )
    training_docs = join_texts(
        pairs.selectExpr("explode(array(winner, loser)) AS doc_id").distinct(), docs
    )
    feature_table = map_column(
        training_docs, "text", _extract_features, "features array<double>"
    ).toArrow()
    n_features = extract_style_features(pa.array([""])).shape[1]
    features = (
        pc.list_flatten(feature_table["features"]).to_numpy().reshape(-1, n_features)
    )
    sorted_pairs = pairs.toArrow().sort_by(
        [("winner", "ascending"), ("loser", "ascending")]
    )
    indices = pa.table(
        {
            side: pc.index_in(sorted_pairs[side], feature_table["doc_id"])
            for side in pairs.columns
        }
    ).drop_null()
    return fit_bradley_terry(
        features[indices["winner"].to_numpy()], features[indices["loser"].to_numpy()]
    )


def quantile_threshold(
    strengths: np.ndarray, counts: np.ndarray, quantile: float
) -> float:
    """Return a strength threshold between two histogram bins, as close to `quantile` as ties allow."""
    padded = np.concatenate(
        [[strengths.min(initial=0) - 1], strengths, [strengths.max(initial=0) + 1]]
    )
    edge_idx = np.abs(np.cumsum([0, *counts]) - quantile * counts.sum()).argmin()
    return float(padded[edge_idx : edge_idx + 2].mean())


def _score_with_margin(
    docs: DataFrame, ranker: Ranker, reject_share: float | None
) -> DataFrame:
    keyed_docs = docs.select(*key_columns(), "text")
    scored = checkpoint_with_small_batches(
        map_column(
            keyed_docs,
            "text",
            lambda texts: {"strength": ranker.strengths(texts)},
            "strength double",
        )
    )
    histogram = scored.groupBy("strength").count().toArrow().sort_by("strength")
    strengths, counts = (column.to_numpy() for column in histogram.columns)
    if reject_share is None:
        reject_share = counts[strengths < 0].sum() / max(counts.sum(), 1)
    return scored.withColumn(
        "margin",
        F.col("strength") - quantile_threshold(strengths, counts, reject_share),
    )


def score_quality(
    docs: DataFrame,
    ranker: Ranker,
    reject_share: float | None = None,
    pass_mark: float = 0.5,
) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1), `predicted` (1 if `score >= pass_mark`) and `strength` for each row.

    The threshold is the `reject_share` quantile of all strengths. The score is a logistic function of strength that
    equals `pass_mark` at the threshold. `reject_share` defaults to the fraction of documents with negative strength,
    because a fixed fraction would reject documents even from a clean corpus.

    Null and empty texts have all-zero features. Identical texts get the same score and prediction, and duplicate
    rows are counted separately. Other columns are ignored, and empty input produces an empty result.
    """
    score = pass_mark / (pass_mark + (1 - pass_mark) * F.exp(-F.col("margin")))
    return _score_with_margin(docs, ranker, reject_share).select(
        "doc_id",
        score.alias("score"),
        (score >= pass_mark).cast("int").alias("predicted"),
        "strength",
    )


def filter_by_quality_score(
    docs: DataFrame, ranker: Ranker, reject_share: float | None = None
) -> DataFrame:
    """Keep the rows that meet the `score_quality` threshold, preserving all columns."""
    return remove_documents(
        docs,
        _score_with_margin(docs, ranker, reject_share)
        .filter("margin < 0")
        .selectExpr(*DOC_KEY, "false AS spare_one"),
    )
