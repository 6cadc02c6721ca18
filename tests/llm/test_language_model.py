from __future__ import annotations

import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchledger.llm import queries
from pitchledger.llm.batches import sizes_to_offsets
from pitchledger.llm.hidden_markov import (
    TRAINING_WINDOW,
    HiddenMarkovModel,
    maximisation_step,
    init_random_hmm,
)
from pitchledger.llm.language_model import score_likelihood
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    split_lowercase_words,
    random_text,
    add_conflicting_columns,
)
from tests.support import assert_rows

BASE_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)


def unigram_scores(rows):
    tokenized_docs = [[*split_lowercase_words(row.text), None] for row in rows]
    held_out_mask = [row.doc_id is None or row.doc_id % 3 == 0 for row in rows]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized_docs, held_out_mask)
        if not is_held_out
        for token in tokens
    )
    total = counts.total()
    for row, tokens, is_held_out in zip(rows, tokenized_docs, held_out_mask):
        score = math.fsum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        yield row.doc_id, is_held_out, len(tokens), sum(
            token in counts for token in tokens
        ), total, score


def test_forward_backward_matches_brute_force_over_all_paths():
    rng = np.random.default_rng(0)
    hmm = HiddenMarkovModel(
        rng.dirichlet(np.ones(4), 3).T, rng.dirichlet(np.ones(3), 5)
    )
    sequences = [[0, 3], [2], [1, 1, 0, 2, 3], [3, 2]]
    likelihoods, counts = [], np.zeros((9, 3))
    for symbols in sequences:
        path_probs = {}
        for path in product(range(3), repeat=len(symbols)):
            events = (
                *zip(symbols, path),
                *(
                    (4 + prev_state, state)
                    for prev_state, state in pairwise((3, *path))
                ),
            )
            path_probs[events] = math.prod(np.vstack(hmm)[event] for event in events)
        likelihoods.append(sum(path_probs.values()))
        for events, path_prob in path_probs.items():
            np.add.at(counts, tuple(zip(*events)), path_prob / likelihoods[-1])
    symbols_and_offsets = np.concatenate(sequences), sizes_to_offsets(
        [len(symbols) for symbols in sequences]
    )
    assert hmm.log10_likelihoods(*symbols_and_offsets) == pytest.approx(
        np.log10(likelihoods)
    )
    assert hmm.expected_counts(*symbols_and_offsets) == pytest.approx(counts)


def test_training_counts_every_symbol_and_learns_transitions():
    symbols = np.tile([0, 1], 2 * TRAINING_WINDOW + 5)
    offsets = np.array([0, len(symbols)])
    hmm = init_random_hmm(np.ones(2), 2, 0)._replace(
        moves=np.array([[0.4, 0.6], [0.6, 0.4], [0.5, 0.5], [0.5, 0.5]])
    )
    for _ in range(30):
        counts = hmm.expected_counts(symbols, offsets)
        hmm = maximisation_step(counts, np.ones(2))
    assert counts[:2].sum(axis=1) == pytest.approx(np.bincount(symbols))
    assert hmm.log10_likelihoods(symbols, offsets)[0] > 0.02 * len(
        symbols
    ) * math.log10(0.5)


@pytest.mark.parametrize(
    ("max_listed", "long_text"),
    [(0, ""), (50, LONG_TEXT), (10**6, "")],
    ids=["0", "50", "all"],
)
def test_single_state_hmm_matches_unigram_model_for_any_max_listed(
    spark, max_listed, long_text
):
    rng = random.Random(9)
    rows = [*EDGE_CASE_TEXTS, *(random_text(rng, 40) for _ in range(60)), long_text]
    docs_df = add_conflicting_columns(
        documents(
            spark,
            [*rows, {"doc_id": 4, "text": "One"}, {"doc_id": None, "text": "no id"}],
        )
    )
    scored = score_likelihood(
        docs_df, F.col("doc_id") % 3 != 0, n_states=1, passes=1, max_listed=max_listed
    ).toArrow()
    assert_rows(scored.select(BASE_COLUMNS), unigram_scores(docs_df.collect()))
    assert scored["score"].to_pylist() == pytest.approx(
        scored["base_score"].to_pylist(), rel=1e-6
    )


@pytest.mark.parametrize("texts", [[], ["never learned", None]])
def test_log_likelihood_is_zero_without_training_rows(spark, texts):
    scored_df = score_likelihood(documents(spark, texts), F.lit(False), passes=1)
    assert_rows(
        scored_df.select("n_known", "train_tokens", "base_score", "score"),
        [(0, 0, 0.0, 0.0)] * len(texts),
    )


def test_hmm_outperforms_unigram_model_on_held_out_texts(spark, data_dir):
    held_out = queries.text_likelihoods(spark, data_dir).where("held_out").toPandas()
    assert (held_out.score < 0).all()
    assert (held_out.score - held_out.base_score).sum() > 0.1 * held_out.n_tokens.sum()
