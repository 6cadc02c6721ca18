"""Score texts with a hidden Markov language model trained on the corpus itself.

Tokens are ASCII-lowercased words plus one end token per text, identified by their 64-bit hash. States emit frequent
tokens directly. All other tokens map to `RARE_SYMBOL`, whose probability is divided among them with add-one
smoothing. This covers the full vocabulary and gives unseen tokens a nonzero probability. With a single state, the
model reduces to an add-one unigram model, whose score is reported as the baseline.

Only a bounded number of token counts is sent to tasks. The rest stay in a DataFrame and are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchledger.llm.batches import (
    TokenizedTexts,
    hash_strings,
    segments_to_list_array,
    pack_segments,
    split_batches,
    split_words,
    unpack_segments,
)
from pitchledger.llm.documents import (
    checkpoint_with_small_batches,
    hash_sample,
    map_column,
)
from pitchledger.llm.hidden_markov import (
    TRAINING_WINDOW,
    HiddenMarkovModel,
    maximisation_step,
    init_random_hmm,
)
from pitchledger.operators.joins import lookup

END_TOKEN = "\n"
SYMBOL_DTYPE = np.dtype("<u2")
RARE_SYMBOL = 0
# Forward-backward stores several values per state for every symbol, so it uses smaller slices than text processing.
SYMBOL_SLICE_BYTES = 1 << 19
WARM_UP_WINDOWS = 1000
WARM_UP_STEPS = 15
ENCODED_SCHEMA = (
    "symbols binary, n_tokens bigint, n_known bigint, n_rare bigint, log_counts double, rare_log_counts double,"
    " unlisted array<bigint>"
)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    vocabulary, codes, offsets = split_words(pc.ascii_lower(texts))
    return TokenizedTexts(
        pa.concat_arrays([vocabulary, pa.array([END_TOKEN], vocabulary.type)]),
        np.insert(codes, offsets[1:], len(vocabulary)),
        offsets + np.arange(len(offsets)),
    )


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        tokens = _tokenize(batch["text"])
        yield pa.record_batch(
            {"token": hash_strings(tokens.vocabulary), "n": np.bincount(tokens.codes)}
        )


class Lexicon(NamedTuple):
    """The most frequent `tokens`, sorted by hash, with their `counts` and `symbols`, plus totals over all tokens."""

    tokens: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    n_tokens: int
    n_distinct: int

    def symbol_totals(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of occurrences and token types per symbol. Unseen tokens count as a single type."""
        occurrences = np.bincount(self.symbols, self.counts, 1).astype(float)
        occurrences[RARE_SYMBOL] += self.n_tokens - self.counts.sum()
        type_counts = np.ones_like(occurrences)
        type_counts[RARE_SYMBOL] += self.n_distinct - (len(type_counts) - 1)
        return occurrences, type_counts

    def encode(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        """Encode each text as symbols, with its token statistics and its out-of-lexicon (`unlisted`) token hashes."""
        tokens = _tokenize(texts)
        hashes = hash_strings(tokens.vocabulary)
        indices = np.searchsorted(self.tokens, hashes)
        in_lexicon = indices < len(self.tokens)
        in_lexicon[in_lexicon] = self.tokens[indices[in_lexicon]] == hashes[in_lexicon]
        log_counts = np.zeros(len(hashes))
        symbols = np.full(len(hashes), RARE_SYMBOL, SYMBOL_DTYPE)
        log_counts[in_lexicon], symbols[in_lexicon] = (
            np.log10(self.counts[indices[in_lexicon]] + 1),
            self.symbols[indices[in_lexicon]],
        )
        unlisted_positions = np.flatnonzero(~in_lexicon[tokens.codes])
        return {
            "symbols": pack_segments(symbols[tokens.codes], tokens.offsets),
            "n_tokens": tokens.sizes,
            "n_known": tokens.totals(in_lexicon).astype(np.int64),
            "n_rare": tokens.totals(symbols == RARE_SYMBOL).astype(np.int64),
            "log_counts": tokens.totals(log_counts),
            "rare_log_counts": tokens.totals(log_counts * (symbols == RARE_SYMBOL)),
            "unlisted": segments_to_list_array(
                hashes[tokens.codes[unlisted_positions]],
                np.searchsorted(unlisted_positions, tokens.offsets),
            ),
        }


def _build_lexicon(counts: DataFrame, max_listed: int) -> Lexicon:
    """Build a lexicon from the highest frequency buckets that fit entirely within `max_listed` tokens.

    Tokens seen only once always map to `RARE_SYMBOL`, so each state learns how often rare tokens occur.
    """
    bucketed = counts.withColumn("band", F.floor(F.log(1.05, "n")))
    bucket_stats = sorted(
        bucketed.groupBy("band").agg(F.count("*"), F.sum("n")).collect(), reverse=True
    )
    bucket_ids, type_counts, occurrences = (
        np.array(bucket_stats, np.int64).reshape(-1, 3).T
    )
    cutoff_bucket = int(bucket_ids[np.cumsum(type_counts) > max_listed].max(initial=-1))
    lexicon_table = (
        bucketed.filter(F.col("band") > cutoff_bucket)
        .select("token", "n")
        .toArrow()
        .sort_by("token")
    )
    tokens = lexicon_table["token"].to_numpy()
    frequencies = lexicon_table["n"].to_numpy()
    top_indices = np.argsort(-frequencies, kind="stable")[
        : min(np.count_nonzero(frequencies > 1), np.iinfo(SYMBOL_DTYPE).max)
    ]
    symbols = np.full(len(frequencies), RARE_SYMBOL, SYMBOL_DTYPE)
    symbols[top_indices] = np.arange(1, len(top_indices) + 1)
    return Lexicon(
        tokens, frequencies, symbols, int(occurrences.sum()), int(type_counts.sum())
    )


def _expectation_step(sequences: DataFrame, model: HiddenMarkovModel) -> np.ndarray:
    """Run one E-step, aggregating expected counts within each partition and then summing them with a shuffle."""
    totals = np.zeros_like(np.vstack(model))
    state_cols = [f"state_{state}" for state in range(totals.shape[1])]

    def compute_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros_like(np.vstack(model))
        for batch in split_batches(batches, "symbols", SYMBOL_SLICE_BYTES):
            counts += model.expected_counts(
                *unpack_segments(batch["symbols"], SYMBOL_DTYPE)
            )
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *counts[nonzero_rows].T.astype(np.float32)],
            names=["event", *state_cols],
        )

    schema = ", ".join(["event bigint", *(f"{name} float" for name in state_cols)])
    event_ids, *sums = (
        sequences.mapInArrow(compute_partial_counts, schema)
        .groupBy("event")
        .sum(*state_cols)
        .toArrow()
        .columns
    )
    totals[event_ids.to_numpy()] = np.column_stack(
        [column.to_numpy() for column in sums]
    )
    return totals


def _train_hmm(
    sequences: DataFrame, lexicon: Lexicon, n_states: int, passes: int, seed: int
) -> HiddenMarkovModel:
    """Train an HMM on all `sequences` with Baum-Welch. The bounded warm-up sample only breaks state symmetry."""
    occurrences, type_counts = lexicon.symbol_totals()
    model = init_random_hmm(occurrences + type_counts, n_states, seed)
    window_bytes = TRAINING_WINDOW * SYMBOL_DTYPE.itemsize
    windows = sequences.selectExpr(
        f"explode(transform(sequence(1, length(symbols), {window_bytes}), at -> substring(symbols, at, {window_bytes}))) AS symbols"
    )
    symbols, offsets = unpack_segments(
        hash_sample(windows, WARM_UP_WINDOWS, "symbols").toArrow()["symbols"],
        SYMBOL_DTYPE,
    )
    for _ in range(WARM_UP_STEPS):
        model = maximisation_step(
            model.expected_counts(symbols, offsets),
            type_counts * (len(symbols) + 1) / (lexicon.n_tokens + 1),
        )
    for _ in range(passes):
        model = maximisation_step(_expectation_step(sequences, model), type_counts)
    return model


def score_likelihood(
    docs: DataFrame,
    is_training: Column,
    n_states: int = 8,
    passes: int = 3,
    max_listed: int = 1 << 19,
    seed: int = 0,
) -> DataFrame:
    """Train for `passes` iterations on the rows of `docs` where `is_training` is true, then score all rows.

    Returns `doc_id`, `held_out`, `n_tokens`, `n_known` (seen in training), `train_tokens`, and the log10
    probabilities `base_score` (add-one unigram baseline) and `score` (HMM) of the full text. At most `max_listed`
    token counts are collected to the driver and sent to tasks.

    A null or empty text consists of just the end token. Rows where `is_training` is null are held out. If there
    are no training rows, every text has probability 1. Duplicate rows are kept for both training and scoring,
    extra columns are ignored, and empty input produces empty output.
    """
    flagged_docs = docs.select(
        "doc_id", (~is_training.eqNullSafe(True)).alias("held_out"), "text"
    )
    partial_counts = (
        flagged_docs.filter("NOT held_out")
        .select("text")
        .mapInArrow(_count_tokens, "token bigint, n bigint")
    )
    counts = checkpoint_with_small_batches(
        partial_counts.groupBy("token").agg(F.expr("sum(n) AS n"))
    )
    lexicon = _build_lexicon(counts, max_listed)
    # Sort by length: forward-backward processes a batch in lockstep, which is fastest when lengths are similar.
    encoded = checkpoint_with_small_batches(
        map_column(flagged_docs, "text", lexicon.encode, ENCODED_SCHEMA)
        .sortWithinPartitions("n_tokens")
        .withColumn("serial", F.monotonically_increasing_id())
    )
    model = _train_hmm(
        encoded.filter("NOT held_out").select("symbols"),
        lexicon,
        n_states,
        passes,
        seed,
    )

    def score_sequences(symbols: pa.Array) -> dict[str, np.ndarray]:
        return {
            "of_symbols": model.log10_likelihoods(
                *unpack_segments(symbols, SYMBOL_DTYPE)
            )
        }

    unlisted_stats = (
        lookup(
            encoded.selectExpr("serial", "explode(unlisted) AS token"),
            counts,
            "token",
            "inner",
        )
        .groupBy("serial")
        .agg(
            F.expr("count(*) AS more_known"),
            F.expr("sum(log10(n + 1)) AS more_log_counts"),
        )
    )
    log_total = math.log10(lexicon.n_tokens + lexicon.n_distinct + 1)
    log_rare_total = math.log10(sum(lexicon.symbol_totals())[RARE_SYMBOL])
    return (
        map_column(
            encoded.drop("unlisted"),
            "symbols",
            score_sequences,
            "of_symbols double",
            SYMBOL_SLICE_BYTES,
        )
        .join(unlisted_stats, "serial", "left")
        .fillna(0, ["more_known", "more_log_counts"])
        .selectExpr(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known + more_known AS n_known",
            f"{lexicon.n_tokens}L AS train_tokens",
            f"log_counts + more_log_counts - n_tokens * {log_total!r}D AS base_score",
            f"of_symbols + rare_log_counts + more_log_counts - n_rare * {log_rare_total!r}D AS score",
        )
    )
