"""Word shingling, MinHash sketches, and all-pairs comparison of a bounded number of shingle sets."""

from __future__ import annotations

from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pitchledger.llm.batches import (
    slice_by_bytes,
    hash_strings,
    sizes_to_offsets,
    pack_segments,
    segment_indices,
    split_words,
)

SKETCH_SIZE = 128
MINHASH_DTYPE = np.dtype("<u2")
SHINGLE_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
BLOCK_CELLS = 1 << 21
# Shingles found in fewer than one in this many sets are counted pairwise rather than by matrix multiplication.
RARE_SHINGLE_DIVISOR = 64


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.delete(values, np.flatnonzero(values[1:] == values[:-1]))


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `width`-word shingles, after ASCII lowercasing.

    A text with fewer than `width` words produces one shingle, and a text with no words produces none.
    """
    sets = []
    for batch_slice in slice_by_bytes(texts):
        words = split_words(pc.ascii_lower(texts[batch_slice]))
        hashes = hash_strings(words.vocabulary).view(np.uint64)[words.codes]
        counts = np.maximum(words.sizes - width + 1, words.sizes > 0)
        starts = segment_indices(words.offsets[:-1], counts)
        ends = np.repeat(words.offsets[1:], counts)
        shingles = np.zeros(len(starts), np.uint64)
        for step in range(width):
            shingles += hashes.take(starts + step, mode="clip") * (starts + step < ends)
            shingles = (shingles ^ (shingles >> 29)) * SHINGLE_MULTIPLIER
        sets += map(
            _deduplicate_sorted,
            np.split(shingles.view(np.int64), sizes_to_offsets(counts)[1:-1]),
        )
    return sets


def sketch_texts(
    texts: pa.Array, width: int, seed: int
) -> dict[str, pa.Array | np.ndarray]:
    """Compute each text's `n_shingles`, 128-bit shingle set `fingerprint` and MinHash `sketch`."""
    sets = shingle_sets(texts, width)
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = (np.concatenate(sets) >> 32).astype(np.uint32)
    starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
    permutations = (
        np.random.default_rng(seed).integers(1 << 32, size=SKETCH_SIZE, dtype=np.uint32)
        | 1
    )
    sketches = np.zeros((len(sets), SKETCH_SIZE), MINHASH_DTYPE)
    permuted = np.empty_like(shingles)
    for position, multiplier in enumerate(permutations):
        sketches[sizes > 0, position] = np.minimum.reduceat(
            np.multiply(shingles, multiplier, out=permuted), starts
        )
    return {
        "n_shingles": sizes,
        "fingerprint": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
        "sketch": pack_segments(
            sketches.ravel(), np.arange(len(sets) + 1) * SKETCH_SIZE
        ),
    }


def _blocks(size: int, cells_per_item: int) -> list[slice]:
    step = max(BLOCK_CELLS // cells_per_item, 1)
    return [slice(start, min(start + step, size)) for start in range(0, size, step)]


def intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are meaningful."""
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    elements = elements[order]
    set_ids = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])[
        order
    ]
    starts = np.flatnonzero(np.concatenate([[True], elements[1:] != elements[:-1]]))
    frequencies = np.diff(starts, append=len(elements))
    is_common = frequencies > max(len(sets) // RARE_SHINGLE_DIVISOR, 1)
    overlaps = np.zeros((len(sets), len(sets)), np.int32)

    common_starts = starts[is_common]
    common_frequencies = frequencies[is_common]
    for block in _blocks(len(common_starts), len(sets)):
        incidence = np.zeros((len(sets), block.stop - block.start), np.float32)
        column = np.repeat(np.arange(incidence.shape[1]), common_frequencies[block])
        incidence[
            set_ids[segment_indices(common_starts[block], common_frequencies[block])],
            column,
        ] = 1
        np.add(overlaps, incidence @ incidence.T, out=overlaps, casting="unsafe")

    is_rare = np.repeat(~is_common & (frequencies > 1), frequencies)
    elements = elements[is_rare]
    set_ids = set_ids[is_rare]
    for distance in count(1):
        matches = np.flatnonzero(elements[distance:] == elements[:-distance])
        if not len(matches):
            return overlaps
        left = set_ids[matches]
        right = set_ids[matches + distance]
        np.add.at(
            overlaps.ravel(),
            np.concatenate([left * len(sets) + right, right * len(sets) + left]),
            np.int32(1),
        )


def jaccard_adjacency(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Build the adjacency matrix of pairs with Jaccard similarity >= `threshold`, using integer arithmetic."""
    numerator, denominator = Fraction(threshold).limit_denominator().as_integer_ratio()
    overlaps = intersection_sizes(sets)
    sizes = np.array([len(shingles) for shingles in sets])
    return np.vstack(
        [
            overlaps[rows] * np.int64(denominator)
            >= numerator * (sizes[rows, None] + sizes - overlaps[rows])
            for rows in _blocks(len(sets), len(sets))
        ]
    )


def label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest node index in its connected component."""
    labels = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if labels[node] < 0 else []
        while len(frontier):
            labels[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels
