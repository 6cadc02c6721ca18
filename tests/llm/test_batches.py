from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchledger.llm.batches import (
    slice_by_size,
    segment_sums,
    iter_sorted_groups,
    split_words,
)
from tests.llm.corpus import words_of


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text(" \t\n\x0b\x0c\r\x1c\x85\u00a0aé😀", max_size=12),
        max_size=6,
    )
)
def test_split_words_splits_on_ascii_whitespace_only(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    actual = [
        words.vocabulary.take(words.codes[start:end]).to_pylist()
        for start, end in zip(words.offsets, words.offsets[1:])
    ]
    assert actual == [words_of(text) for text in texts]


def test_slice_by_size_covers_all_items_without_splitting_any():
    slices = list(slice_by_size(np.array([3, 0, 9, 50, 1, 1]), 10))
    assert [(chunk.start, chunk.stop) for chunk in slices] == [(0, 3), (3, 4), (4, 6)]
    assert not list(slice_by_size(np.array([], int), 10))


def test_empty_segments_sum_to_zero():
    assert segment_sums(np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]


def test_sorted_groups_span_batch_boundaries():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1, 2], [], [2], [2, 3])
    ]
    groups = [
        pa.concat_batches(group)["key"].to_pylist()
        for group in iter_sorted_groups(batches, "key")
    ]
    assert groups == [[1, 1], [2, 2, 2], [3]]
