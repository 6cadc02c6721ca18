"""Plan sequence packing using only the histogram of piece lengths.

Based on Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). Runtime and plan size are
bounded in terms of the sequence capacity, regardless of the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np

# The lengths of the pieces in one sequence, in order.
Pattern = tuple[int, ...]


def enumerate_exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all patterns of up to three observed lengths that fill a sequence exactly, as zero-padded columns."""
    capacity = len(histogram) - 1
    is_present = histogram > 0
    is_present[0] = True
    lengths = np.flatnonzero(is_present)
    shortest, middle = np.meshgrid(
        lengths[lengths <= capacity // 3], lengths[lengths <= capacity // 2]
    )
    longest = capacity - middle - shortest
    valid = (shortest <= middle) & (middle <= longest) & is_present[longest]
    return np.stack([longest[valid], middle[valid], shortest[valid]])


def fit_repeat_counts(
    patterns: np.ndarray, histogram: np.ndarray, initial_repeats: np.ndarray, steps: int
) -> np.ndarray:
    """Fit pattern repeat counts by non-negative least squares so that the pieces used match `histogram`.

    Errors are weighted by length, since a short piece is easy to place later. The multiplicative update of
    Daube-Witherspoon and Muehllehner (1986) lowers the error at every step and keeps the counts non-negative.
    """
    weights = np.arange(len(histogram), dtype=float)
    weighted_targets, repeats = (weights * histogram)[patterns].sum(
        axis=0
    ), initial_repeats.copy()
    for _ in range(steps):
        fitted_counts = sum(
            np.bincount(lengths, repeats, len(histogram)) for lengths in patterns
        )
        repeats *= weighted_targets / np.maximum(
            (weights * fitted_counts)[patterns].sum(axis=0), np.finfo(float).eps
        )
    return repeats


def fit_integer_repeat_counts(
    histogram: np.ndarray, steps: int = 40
) -> Counter[Pattern]:
    """Fit integer repeat counts without exceeding the piece counts in `histogram`.

    Least squares spreads small fractional counts over all patterns, and these would round to zero. To avoid this,
    prune the least-used patterns and refit until there are no more patterns than distinct lengths.
    """
    patterns = enumerate_exact_patterns(histogram)
    repeats = fit_repeat_counts(
        patterns,
        histogram,
        np.random.default_rng(0).exponential(size=patterns.shape[1]),
        steps,
    )
    while len(repeats) > np.count_nonzero(histogram):
        min_counts = np.where(patterns > 0, histogram[patterns], np.inf).min(axis=0)
        top_indices = np.argsort(-repeats / min_counts, kind="stable")[
            : len(repeats) * 2 // 3
        ]
        patterns = patterns[:, top_indices]
        repeats = fit_repeat_counts(patterns, histogram, repeats[top_indices], steps)

    plan, remaining = Counter(), histogram.copy()
    for index in np.argsort(-repeats, kind="stable"):
        pattern = tuple(int(length) for length in patterns[:, index] if length)
        count = min(
            round(repeats[index]),
            *(int(remaining[length]) // pattern.count(length) for length in pattern),
        )
        np.subtract.at(remaining, list(pattern), count)
        plan[pattern] = count
    return +plan


def best_fit_decreasing(histogram: np.ndarray) -> Counter[Pattern]:
    """Pack each piece, longest first, into the fullest sequence it fits, updating identical sequences in bulk."""
    capacity = len(histogram) - 1
    bins_by_free_space = defaultdict(list, {capacity: [((), int(histogram.sum()))]})
    free_spaces = [capacity]

    def add_bins(pattern: Pattern, count: int) -> None:
        free_space = capacity - sum(pattern)
        if count:
            if not bins_by_free_space[free_space]:
                insort(free_spaces, free_space)
            bins_by_free_space[free_space].append((pattern, count))

    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space = free_spaces[bisect_left(free_spaces, length)]
            pattern, count = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_spaces.remove(free_space)
            pieces_per_bin = min(free_space // length, remaining)
            n_bins = min(count, remaining // pieces_per_bin)
            add_bins(pattern + (length,) * pieces_per_bin, n_bins)
            add_bins(pattern, count - n_bins)
            remaining -= n_bins * pieces_per_bin
    return Counter(
        {
            pattern: count
            for bins in bins_by_free_space.values()
            for pattern, count in bins
            if pattern
        }
    )


def plan_patterns(histogram: np.ndarray) -> Counter[Pattern]:
    """Return sequence counts per pattern that pack exactly `histogram[n]` pieces of each length n up to capacity."""
    plan = fit_integer_repeat_counts(histogram)
    residual = histogram.copy()
    for pattern, count in plan.items():
        np.subtract.at(residual, list(pattern), count)
    return plan + best_fit_decreasing(residual)
