from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pitchledger.llm import queries, recipe
from pitchledger.llm.packing import assemble_sequences, pack_pieces
from pitchledger.llm.patterns import (
    enumerate_exact_patterns,
    fit_repeat_counts,
    plan_patterns,
    fit_integer_repeat_counts,
)
from pitchledger.llm.tables import read_table
from pitchledger.llm.tokenizing import tokenize_and_chunk
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    add_conflicting_columns,
)
from tests.support import assert_rows, make_df


def tokenizer_file(filename=recipe.TOKENIZER_FILE):
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


def expected_chunks(docs_df, tokenizer_path, max_length):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for row in docs_df.collect():
        token_ids = np.array(
            [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), max_length)):
            chunk = token_ids[start : start + max_length]
            yield row.doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def count_gapless_sequences(packed_rows, max_length):
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= max_length and set(
        sequence_lengths
    ) == set(range(len(sequence_lengths)))
    return len(sequence_lengths)


@settings(deadline=None)
@given(st.lists(st.integers(0, 5) | st.integers(0, 10**12), min_size=1, max_size=24))
def test_packing_plan_matches_length_histogram_exactly(counts):
    histogram = np.array([0, *counts])
    planned_counts = Counter()
    for pattern, repeats in plan_patterns(histogram).items():
        assert 0 < sum(pattern) <= len(counts)
        for length in pattern:
            planned_counts[length] += repeats
    assert [
        planned_counts[length] for length in range(len(histogram))
    ] == histogram.tolist()


def test_least_squares_outperforms_best_fit_decreasing():
    histogram = np.bincount([5, 3, 2, 4, 3, 3] * 100, minlength=11)
    patterns = enumerate_exact_patterns(histogram)
    repeats = fit_repeat_counts(patterns, histogram, np.ones(patterns.shape[1]), 2000)
    fitted_counts = sum(np.bincount(lengths, repeats, 11) for lengths in patterns)
    assert repeats.min() >= 0 and fitted_counts[1:] == pytest.approx(
        histogram[1:], abs=0.5
    )
    assert plan_patterns(histogram).total() <= 201


def test_fitted_patterns_cover_most_of_a_realistic_histogram():
    lengths = np.random.default_rng(0).lognormal(4.5, 0.9, 30_000).astype(int) % 256 + 1
    histogram = np.bincount(lengths, minlength=257)
    assert (
        0.9
        < fit_integer_repeat_counts(histogram).total()
        / plan_patterns(histogram).total()
    )
    assert plan_patterns(histogram).total() < 1.002 * lengths.sum() / 256


@pytest.mark.parametrize(
    ("name", "by_word"), [(recipe.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_chunks_match_full_text_tokenization(spark, name, by_word):
    max_length_text = "a " * 63
    special_token_text = "before<|endoftext|> after <|startoftext|>"
    rows = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT[:300_000],
        max_length_text,
        special_token_text,
        {"doc_id": 3, "text": "one"},
        {"doc_id": None},
    ]
    docs_df = add_conflicting_columns(documents(spark, rows))
    chunks_df = tokenize_and_chunk(
        docs_df, tokenizer_file(name), 64, 0, drops_white_space=by_word
    )
    assert_rows(chunks_df, expected_chunks(docs_df, tokenizer_file(name), 64))


def test_packing_handles_skewed_lengths_duplicate_rows_and_extra_columns(spark):
    rng = random.Random(8)
    rows = [(doc_id, rng.randint(1, 100)) for doc_id in range(2000)] + [
        (None, 7)
    ] * 1000
    chunks_df = add_conflicting_columns(
        make_df(spark, "doc_id bigint, length bigint", rows)
    )
    packed_df = pack_pieces(chunks_df.selectExpr("*", "'stale' AS offset"), 100)
    assert_rows(packed_df.drop("sequence_id", "offset"), chunks_df)
    assert (
        count_gapless_sequences(packed_df.collect(), 100)
        < 1.02 * sum(length for _, length in rows) / 100
    )


def test_assembled_sequences_split_back_into_original_chunks(spark):
    chunks_df = tokenize_and_chunk(
        documents(spark, EDGE_CASE_TEXTS), tokenizer_file(), 32, 0
    )
    unpacked_rows = []
    for sequence in assemble_sequences(pack_pieces(chunks_df, 32)).collect():
        chunks = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)[:-1]
        )
        unpacked_rows += [
            (doc_id, chunk.tobytes()) for doc_id, chunk in zip(sequence.doc_ids, chunks)
        ]
    assert_rows(chunks_df.select("doc_id", "ids"), unpacked_rows)


@pytest.mark.parametrize("length", [None, 0, 11])
def test_packing_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError):
        pack_pieces(make_df(spark, "length bigint", [(3,), (length,)]), 10)


def test_empty_input_returns_no_chunks(spark):
    assert (
        pack_pieces(recipe.build_training_pieces(documents(spark, [])), 2048).collect()
        == []
    )


def test_corpus_packing_is_near_optimal(spark, data_dir):
    packed_df = queries.packed_pieces(spark, data_dir)
    expected = list(
        expected_chunks(
            read_table(spark, data_dir, "documents"), tokenizer_file(), 2048
        )
    )
    assert_rows(
        packed_df.drop("sequence_id", "offset"),
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected],
    )
    assert (
        count_gapless_sequences(packed_df.collect(), 2048)
        <= sum(chunk[3] for chunk in expected) / 2048 + 2
    )
