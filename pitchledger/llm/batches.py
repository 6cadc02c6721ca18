"""Executor-side Arrow batch utilities for size-bounded slicing and word tokenization."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_indices(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices `start`, ..., `start + size - 1` of all segments."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of `values`. Empty segments sum to 0."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty))
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.float64)
    return sums


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices whose total size exceeds `limit` by at most one item."""
    slice_ids = sizes_to_offsets(sizes)[:-1] // limit
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(sizes)]
    return (slice(int(start), int(stop)) for start, stop in pairwise(boundaries))


def slice_by_bytes(
    values: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a string or binary array into slices of about `target_bytes`. Individual values are never split."""
    return slice_by_size(pc.binary_length(values).fill_null(0).to_numpy(), target_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `target_bytes` of data in `column`."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in slice_by_bytes(batch[column], target_bytes)
        )
        pa.default_memory_pool().release_unused()


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Group consecutive rows by the integer column `key`, yielding one batch iterator per group."""

    def iter_keyed_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = batch[key].to_numpy()
            for start, stop in pairwise(
                [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
            ):
                yield keys[start], batch.slice(start, stop - start)

    return (
        (batch for _, batch in group)
        for _, group in groupby(iter_keyed_slices(), lambda item: item[0])
    )


def pack_segments(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of `values` into a single binary value."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_segments(
    packed: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary array into values and offsets. Inverse of `pack_segments`."""
    offsets = sizes_to_offsets(
        pc.binary_length(packed).to_numpy() // np.dtype(dtype).itemsize
    )
    data_buffer = pa.chunked_array(packed).combine_chunks().buffers()[2]
    return np.frombuffer(data_buffer, dtype, offsets[-1]), offsets


def segments_to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment of `values`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def list_array_to_segments(list_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list array into values and offsets. Inverse of `segments_to_list_array`."""
    return list_array.flatten().to_numpy(), sizes_to_offsets(
        list_array.value_lengths().to_numpy()
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a signed 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings)
    ).view(np.int64)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a batch of texts. Text i consists of `vocabulary[codes[offsets[i]:offsets[i + 1]]]`.

    Features that depend only on the word itself are computed once per vocabulary entry.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def totals(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum `vocab_values` (one value per vocabulary entry) over the words of each text."""
        return segment_sums(vocab_values[self.codes], self.offsets)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. Null texts produce no words."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    flat_parts = parts.flatten()
    is_word = pc.greater(pc.binary_length(flat_parts), 0)
    words = flat_parts.filter(is_word).dictionary_encode()
    word_offsets = sizes_to_offsets(is_word.to_numpy(zero_copy_only=False))
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        word_offsets[parts.offsets.to_numpy()],
    )
