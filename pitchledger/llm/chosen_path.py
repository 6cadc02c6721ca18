"""Candidate generation using the Chosen Path set similarity join of Christiani, Pagh and Sivertsen (2018).

Each tree starts with all sets in its root. A node samples 1 / threshold sketch positions on average and, for each
position, partitions its sets into child nodes by MinHash value. A pair at the threshold therefore shares one child
on average, while the collision probability of less similar pairs decays exponentially. Small nodes are compared
exhaustively, oversized nodes are split further, and enough independent trees are built to reach the target recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.llm.batches import sizes_to_offsets, unpack_segments
from pitchledger.llm.shingles import (
    MINHASH_DTYPE,
    SKETCH_SIZE,
    label_connected_components,
)
from pitchledger.operators.joins import lookup
from pitchledger.runtime import checkpoint, checkpoint_and_aggregate

LEVELS_PER_PASS = 3
MAX_PASSES = 3
# Fraction of the false negative budget reserved for sketches that underestimate similarity.
SKETCH_FALSE_NEGATIVE_SHARE = 0.001


def plan_search(threshold: float, recall: float) -> tuple[int, int]:
    """Return the number of trees and minimum MinHash matches that achieve `recall` for pairs at `threshold`.

    Assumes the worst case, in which a pair must share a node all the way to the maximum depth.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must be in (0, 1] and the recall in (0, 1).")
    match_counts = np.arange(SKETCH_SIZE + 1)
    binomial_coeffs = np.array([math.comb(SKETCH_SIZE, k) for k in match_counts], float)
    match_pmf = (
        binomial_coeffs
        * threshold**match_counts
        * (1 - threshold) ** (SKETCH_SIZE - match_counts)
    )
    min_matches = int(
        np.searchsorted(
            np.cumsum(match_pmf), (1 - recall) * SKETCH_FALSE_NEGATIVE_SHARE
        )
    )
    p_extra_branch, min_branches = math.modf(1 / threshold)
    p_collision = match_counts >= min_matches
    for _ in range(LEVELS_PER_PASS * MAX_PASSES):
        p_miss = 1 - match_counts / SKETCH_SIZE * p_collision
        p_collision = 1 - p_miss**min_branches * (
            1 - p_extra_branch + p_extra_branch * p_miss
        )
    return (
        next(
            n_trees
            for n_trees in count(1)
            if match_pmf @ (1 - p_collision) ** n_trees <= 1 - recall
        ),
        min_matches,
    )


def _expand_paths(paths: DataFrame, threshold: float) -> DataFrame:
    n_branches_expr = (
        f"int({1 / threshold!r}D + shiftrightunsigned(xxhash64(node), 11) / pow(2, 53))"
    )
    position_expr = f"int(pmod(xxhash64(node, selection), {SKETCH_SIZE}))"
    itemsize = MINHASH_DTYPE.itemsize
    for _ in range(LEVELS_PER_PASS):
        paths = paths.selectExpr(
            "*", f"explode_outer(sequence(1, {n_branches_expr})) AS selection"
        ).selectExpr(
            "set_id",
            "sketch",
            f"xxhash64(node, selection, substring(sketch, {position_expr} * {itemsize} + 1, {itemsize})) AS node",
        )
    return paths


def _compare_leaves(leaves: DataFrame, sets: DataFrame, min_matches: int) -> DataFrame:
    """Return edges spanning each component of similar sketches in a leaf. Identical leaves are deduplicated first."""

    def compute_spanning_edges(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sketches = batch["members"].flatten().flatten()
            minhashes = unpack_segments(sketches, MINHASH_DTYPE)[0].reshape(
                -1, SKETCH_SIZE
            )
            starts = sizes_to_offsets(batch["members"].value_lengths().to_numpy())[:-1]
            root_indices = [
                start
                + label_connected_components(
                    (leaf[:, None] == leaf).sum(axis=2, dtype=np.uint8) >= min_matches
                )
                for start, leaf in zip(starts, np.split(minhashes, starts[1:]))
            ]
            yield pa.record_batch(
                {"a": ids.take(np.concatenate(root_indices)), "b": ids}
            )

    memberships = (
        leaves.groupBy("node")
        .agg(F.expr("sort_array(collect_list(set_id)) AS set_ids"))
        .filter("size(set_ids) > 1")
        .select("set_ids")
        .distinct()
        .withColumn("leaf", F.xxhash64("set_ids"))
        .selectExpr("leaf", "explode(set_ids) AS set_id")
    )
    return (
        memberships.join(sets, "set_id")
        .groupBy("leaf")
        .agg(F.expr("sort_array(collect_list(struct(set_id, sketch))) AS members"))
        .mapInArrow(compute_spanning_edges, "a bigint, b bigint")
    )


def find_candidate_edges(
    sets: DataFrame, threshold: float, recall: float, leaf_size: int, seed: int
) -> DataFrame:
    """Return edges (`a`, `b`) that connect potentially similar `sets` (`set_id`, `sketch`), directly or transitively.

    Each node emits fewer edges than it has members, rather than all pairs. A node that still exceeds `leaf_size` at
    the maximum depth is treated as a cluster of near-duplicates, and all its members are connected.
    """
    n_trees, min_matches = plan_search(threshold, recall)
    sets = sets.select("set_id", "sketch")
    paths = sets.withColumn(
        "node",
        F.explode(
            F.array(*(F.xxhash64(F.lit([seed, tree])) for tree in range(n_trees)))
        ),
    )
    leaf_dfs, edge_dfs = [], []
    for pass_number in range(1, MAX_PASSES + 1):
        paths = _expand_paths(paths, threshold)
        nodes = paths.groupBy("node").agg(
            F.expr("min(set_id) AS first_id"), F.expr("count(*) AS size")
        )
        oversized_nodes, n_oversized = checkpoint_and_aggregate(
            nodes.filter(F.col("size") > leaf_size), "count(*)"
        )
        leaf_dfs.append(
            paths.join(oversized_nodes, "node", "left_anti").select("node", "set_id")
        )
        if not n_oversized:
            break
        if pass_number < MAX_PASSES:
            paths = checkpoint(paths.join(oversized_nodes, "node", "left_semi"))
        else:
            edge_dfs.append(
                lookup(paths, oversized_nodes, "node", "inner").selectExpr(
                    "first_id AS a", "set_id AS b"
                )
            )
    edge_dfs.append(
        _compare_leaves(reduce(DataFrame.union, leaf_dfs), sets, min_matches)
    )
    return reduce(DataFrame.union, edge_dfs).filter("a != b").distinct()
