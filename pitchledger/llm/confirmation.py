"""Split candidate clusters of texts into the exact connected components of their similarity graph.

A cluster that fits in one task is compared exhaustively there, so each text is shuffled once. Larger clusters are
hash-partitioned into chunks, with a few anchor texts replicated to every chunk. Texts connected to the most frequently
reached anchor already form one component, the core, and need no further comparison with each other. Only the
remaining unmatched texts are then compared with every chunk.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.llm.batches import (
    segments_to_list_array,
    sizes_to_offsets,
    iter_sorted_groups,
)
from pitchledger.llm.documents import checkpoint_with_small_batches, map_column
from pitchledger.llm.shingles import (
    label_connected_components,
    shingle_sets,
    jaccard_adjacency,
)
from pitchledger.operators.graphs import connected_components
from pitchledger.operators.joins import lookup
from pitchledger.operators.ordering import top_n_per_group
from pitchledger.runtime import checkpoint, checkpoint_and_aggregate

N_ANCHORS = 8
CHUNK_BYTES = 4 << 20


def _tile_components(tiles: DataFrame, threshold: float, width: int) -> DataFrame:
    """Label each row with its `component` within its `tile` and a bitmask of the `anchors` in that component."""

    def label_components(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in iter_sorted_groups(batches, "tile"):
            tile = pa.concat_batches(group)
            root_indices = label_connected_components(
                jaccard_adjacency(shingle_sets(tile["text"], width), threshold)
            )
            anchor_masks = np.zeros(len(tile), np.int32)
            np.bitwise_or.at(anchor_masks, root_indices, tile["anchor_bit"].to_numpy())
            columns = [
                tile["cluster"],
                tile["set_id"],
                tile["set_id"].take(root_indices),
                anchor_masks[root_indices],
            ]
            yield pa.record_batch(
                columns, names=["cluster", "set_id", "component", "anchors"]
            )

    return (
        tiles.select("tile", "cluster", "set_id", "anchor_bit", "text")
        .repartition("tile")
        .sortWithinPartitions("tile", "set_id")
        .mapInArrow(
            label_components,
            "cluster bigint, set_id bigint, component bigint, anchors int",
        )
    )


def _find_core_members(tile_labels: DataFrame) -> DataFrame:
    """Return the `set_id`s connected to the most frequently reached anchor in their cluster."""
    anchor_matches = tile_labels.withColumn(
        "anchor", F.explode(F.lit(list(range(N_ANCHORS))))
    ).filter("getbit(anchors, anchor) = 1")
    top_anchors = anchor_matches.groupBy("cluster").agg(
        F.mode("anchor", deterministic=True).alias("anchor")
    )
    return (
        lookup(anchor_matches, top_anchors, ["cluster", "anchor"], "left_semi")
        .select("set_id")
        .distinct()
    )


def _find_isolated_members(
    members: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Return the `set_id`s with too many unshared shingles to reach `threshold` with another text in their cluster."""

    def compute_shingles(texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        sets = shingle_sets(texts, width)
        sizes = np.array([len(shingles) for shingles in sets])
        return {
            "size": sizes,
            "shingles": segments_to_list_array(
                np.concatenate(sets), sizes_to_offsets(sizes)
            ),
        }

    texts = members.select("cluster", "set_id", "text")
    return (
        map_column(
            texts, "text", compute_shingles, "size bigint, shingles array<bigint>"
        )
        .selectExpr("cluster", "set_id", "size", "explode(shingles) AS shingle")
        .groupBy("cluster", "shingle")
        .agg(
            F.expr("count(*) AS holders"),
            F.expr("min(set_id) AS set_id"),
            F.expr("min(size) AS size"),
        )
        .filter("holders = 1")
        .groupBy("set_id", "size")
        .count()
        .filter(f"size - count < floor({threshold!r}D * size)")
        .select("set_id")
    )


def _build_unmatched_tiles(members: DataFrame) -> DataFrame:
    """Pair each chunk of unmatched (`stray`) rows with every chunk in its cluster, producing one `tile` per pair."""
    chunk_counts = members.groupBy("cluster").agg(
        F.expr("ceil(sum(if(stray, load, 0))) AS stray_chunks"),
        F.expr("ceil(sum(if(stray, 0, load))) AS core_chunks"),
    )
    hash_expr = "xxhash64(set_id)"
    return (
        lookup(members, chunk_counts.filter("stray_chunks > 0"), "cluster", "inner")
        .selectExpr(
            "*",
            f"if(stray, pmod({hash_expr}, stray_chunks), stray_chunks + pmod({hash_expr}, core_chunks)) AS chunk",
            "explode(sequence(0, stray_chunks + if(stray, core_chunks, 0) - 1)) AS partner",
        )
        .selectExpr(
            "*",
            "xxhash64(cluster, sort_array(array(chunk, partner))) AS tile",
            "0 AS anchor_bit",
        )
    )


def exact_components(
    members: DataFrame, threshold: float, width: int, chunk_size: int
) -> DataFrame:
    """Assign a `component` to each `set_id` in `members` (`cluster`, `set_id`, `text`) by comparing full shingle sets.

    Each chunk holds about `chunk_size` texts, or fewer if the texts are long.
    """
    members = checkpoint(
        members.withColumn(
            "load",
            F.greatest(F.octet_length("text") / CHUNK_BYTES, F.lit(1 / chunk_size)),
        )
    )
    oversized_clusters, n_oversized = checkpoint_and_aggregate(
        members.groupBy("cluster")
        .agg(F.expr("ceil(sum(load)) AS chunks"))
        .filter("chunks > 1"),
        "count(*)",
    )
    with_chunk_counts = lookup(members, oversized_clusters, "cluster")
    anchors = top_n_per_group(
        with_chunk_counts.filter("chunks > 1"),
        ["cluster"],
        "xxhash64(set_id), set_id",
        N_ANCHORS,
    ).selectExpr(
        "* EXCEPT (place)",
        "explode(sequence(0, chunks - 1)) AS chunk",
        "shiftleft(1, int(place) - 1) AS anchor_bit",
    )
    chunked = with_chunk_counts.selectExpr(
        "*", "pmod(xxhash64(set_id), coalesce(chunks, 1)) AS chunk", "0 AS anchor_bit"
    )
    tiles = chunked.unionByName(anchors).withColumn(
        "tile", F.xxhash64("cluster", "chunk")
    )
    tile_labels = checkpoint_with_small_batches(
        _tile_components(tiles, threshold, width)
    )
    if not n_oversized:
        return tile_labels.select("set_id", "component")

    partial_labels, oversized_members = (
        df.join(oversized_clusters, "cluster", "left_semi")
        for df in (tile_labels, members)
    )
    candidates = (
        oversized_members.join(
            _find_isolated_members(oversized_members, threshold, width),
            "set_id",
            "left_anti",
        )
        .join(
            _find_core_members(partial_labels).withColumn("stray", F.lit(False)),
            "set_id",
            "left",
        )
        .fillna(True, "stray")
    )
    edges = partial_labels.unionByName(
        _tile_components(
            _build_unmatched_tiles(checkpoint(candidates)), threshold, width
        )
    )
    merged = connected_components(
        edges.selectExpr("component AS a", "set_id AS b")
    ).toDF("set_id", "component")
    return (
        tile_labels.join(oversized_clusters, "cluster", "left_anti")
        .select("set_id", "component")
        .unionByName(merged)
    )
