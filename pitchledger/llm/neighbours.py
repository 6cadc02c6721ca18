"""Approximate nearest neighbour search by cosine similarity, using several shifted Hilbert curves.

Each curve is split into equal-sized key ranges, which Spark range-partitions. On every curve, a query searches the
ranges within a radius of its own key. The candidates are merged and reranked by exact cosine similarity.

The required radius depends on the data: small for vectors near a low-dimensional manifold, large for random noise.
It is therefore calibrated on sample queries (probes) whose exact neighbours are found by brute force.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchledger.llm.batches import (
    segments_to_list_array,
    list_array_to_segments,
    iter_sorted_groups,
)
from pitchledger.llm.documents import hash_sample
from pitchledger.llm.hilbert import HilbertCurves, fit_curves
from pitchledger.operators.ordering import top_n_per_group
from pitchledger.runtime import checkpoint, checkpoint_and_aggregate, empty_dataframe

MAX_RANGE_ROWS = 1 << 15
MAX_SCORES_AT_ONCE = 1 << 20
# Matrix product rounding varies by block, so it is only used to select candidates within this tolerance of the top k.
ROUNDING_MARGIN = 1e-12


def _to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    values, offsets = list_array_to_segments(list_array)
    matrix = np.zeros((len(list_array), width))
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrix


def _unit_vectors(batch: pa.RecordBatch, width: int) -> np.ndarray:
    vectors = _to_matrix(batch["embedding"], width)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _exact_top_k(
    queries: pa.RecordBatch, rows: pa.RecordBatch, k: int, width: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield query indices, row indices and exact cosine scores of each query's top k rows, excluding self-matches."""
    query_vectors = _unit_vectors(queries, width)
    row_vectors = _unit_vectors(rows, width)
    query_ids = queries["vec_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    for chunk in np.array_split(
        np.arange(len(query_vectors)),
        1 + len(query_vectors) * len(row_vectors) // MAX_SCORES_AT_ONCE,
    ):
        non_self_mask = query_ids[chunk, None] != row_ids
        approx_scores = np.where(
            non_self_mask, query_vectors[chunk] @ row_vectors.T, -np.inf
        )
        kth = -min(k, len(row_vectors))
        query_idx, row_idx = np.nonzero(
            non_self_mask
            & (
                approx_scores
                >= np.partition(approx_scores, kth)[:, kth, None] - ROUNDING_MARGIN
            )
        )
        query_idx = chunk[query_idx]
        scores = sum(
            query_vectors[query_idx, dim] * row_vectors[row_idx, dim]
            for dim in range(width)
        )
        order = np.lexsort((row_ids[row_idx], -scores, query_idx))
        top_k = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        yield query_idx[top_k], row_idx[top_k], scores[top_k]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.selectExpr(
        "bigint(vec_id) AS vec_id",
        "embedding",
        "shiftrightunsigned(xxhash64(1, vec_id), 11) / pow(2, 53) AS draw",
    ).filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    )


def _collect_sample(df: DataFrame, size: int) -> pa.RecordBatch:
    table = hash_sample(df, size, "vec_id").toArrow()
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], names=table.column_names
    )


def _add_curve_positions(vectors: DataFrame, curves: HilbertCurves) -> DataFrame:
    def add_positions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            positions = curves.places(
                _unit_vectors(batch, len(curves.centre)), batch["draw"].to_numpy()
            )
            position_lists = segments_to_list_array(
                positions.ravel(), np.arange(len(batch) + 1) * positions.shape[1]
            )
            yield batch.drop_columns("draw").append_column("places", position_lists)

    schema = vectors.selectExpr(
        "vec_id", "embedding", "CAST(NULL AS array<double>) AS places"
    ).schema
    return checkpoint(vectors.mapInArrow(add_positions, schema))


def _merged(candidates: DataFrame, k: int) -> DataFrame:
    """Deduplicate the candidates and return the top k neighbours for each query."""
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        *(F.max(name).alias(name) for name in candidates.columns[2:])
    )
    return top_n_per_group(deduplicated, ["query_id"], "score DESC, vec_id", k)


def _estimate_search_radius(
    index: DataFrame,
    probes: pa.RecordBatch,
    curves: HilbertCurves,
    k: int,
    recall: float,
) -> float:
    """Return the radius that covers a `recall` fraction of the probes' exact neighbours on at least one curve."""
    n_curves = len(curves.landmarks)
    width = len(curves.centre)

    def find_exact_neighbours(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for probe_idx, row_idx, scores in _exact_top_k(probes, batch, k, width):
                deltas = _to_matrix(
                    probes["places"].take(probe_idx), n_curves
                ) - _to_matrix(batch["places"].take(row_idx), n_curves)
                columns = [
                    probes["vec_id"].take(probe_idx),
                    batch["vec_id"].take(row_idx),
                    scores,
                    np.abs(deltas).min(axis=1),
                ]
                yield pa.record_batch(
                    columns, names=["query_id", "vec_id", "score", "gap"]
                )

    candidates = index.mapInArrow(
        find_exact_neighbours,
        "query_id bigint, vec_id bigint, score double, gap double",
    )
    distances = _merged(candidates, k).select("gap").toArrow()["gap"].to_numpy()
    return (
        float(np.quantile(distances, recall, method="higher"))
        if len(distances)
        else 0.0
    )


def _search_ranges(
    index: DataFrame,
    queries: DataFrame,
    n_ranges: int,
    radius: float,
    k: int,
    width: int,
) -> DataFrame:
    """Return each query's top k rows per searched key range, buffering the range's rows and streaming its queries."""

    def to_range_id(position: Column) -> Column:
        return F.col("curve") * n_ranges + F.least(
            F.greatest(F.floor(position * n_ranges), F.lit(0)), F.lit(n_ranges - 1)
        )

    def explode_ranges(df: DataFrame, distance: float, is_query: bool) -> DataFrame:
        ranges = F.sequence(
            to_range_id(F.col("place") - distance),
            to_range_id(F.col("place") + distance),
        )
        return df.select(
            "vec_id", "embedding", F.posexplode("places").alias("curve", "place")
        ).select(
            F.explode(ranges).alias("key_range"),
            F.lit(is_query).alias("asking"),
            "vec_id",
            "embedding",
        )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for range_batches in iter_sorted_groups(batches, "key_range"):
            index_batches = []
            for batch in range_batches:
                index_batches.append(batch.filter(pc.invert(batch["asking"])))
                query_batch = batch.filter(batch["asking"])
                if len(query_batch) and len(rows := pa.concat_batches(index_batches)):
                    for query_idx, row_idx, scores in _exact_top_k(
                        query_batch, rows, k, width
                    ):
                        columns = [
                            query_batch["vec_id"].take(query_idx),
                            rows["vec_id"].take(row_idx),
                            scores,
                        ]
                        yield pa.record_batch(
                            columns, names=["query_id", "vec_id", "score"]
                        )

    return (
        explode_ranges(index, 0.0, False)
        .unionByName(explode_ranges(queries, radius, True))
        .repartitionByRange("key_range")
        .sortWithinPartitions("key_range", "asking")
        .mapInArrow(search_partition, "query_id bigint, vec_id bigint, score double")
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    n_curves: int = 16,
    max_landmarks: int = 1 << 14,
    max_probes: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate `k` nearest `vectors` for each query as `query_id`, `rank`, `vec_id` and cosine `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. A query never matches its own id, and ties
    go to the smaller id. The curves are fitted on at most `max_landmarks` vectors, and the search radius is
    calibrated to reach `recall` on at most `max_probes` queries.

    Rows with a null id are skipped, as are vectors that are null, empty, all zero or contain null or non-finite
    values. Shorter vectors are zero-padded. Duplicate ids count once, with their highest score. Among identical
    vectors, only the k + 1 smallest ids can ever be returned, so only those are indexed. If either input is empty,
    the result is empty.
    """
    duplicate_rank = F.expr(
        "dense_rank() OVER (PARTITION BY embedding ORDER BY vec_id)"
    )
    vectors, (n_vectors, width) = checkpoint_and_aggregate(
        _filter_valid_vectors(vectors)
        .withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= k + 1)
        .drop("copy")
        .distinct(),
        "array(count(*), max(size(embedding)))",
    )
    queries, query_width = checkpoint_and_aggregate(
        _filter_valid_vectors(queries), "max(size(embedding))"
    )
    if not n_vectors or not query_width:
        return empty_dataframe(
            vectors.sparkSession,
            "query_id bigint, rank int, vec_id bigint, score double",
        )

    width = max(width, query_width)
    curves = fit_curves(
        _unit_vectors(_collect_sample(vectors, max_landmarks), width), n_curves, seed
    )
    index = _add_curve_positions(vectors, curves)
    queries = _add_curve_positions(queries, curves)
    radius = _estimate_search_radius(
        index, _collect_sample(queries, max_probes), curves, k, recall
    )
    # Smaller ranges fit the search window more tightly; larger ranges replicate each query fewer times.
    n_ranges = math.ceil(n_vectors / min(4 * math.sqrt(n_vectors), MAX_RANGE_ROWS))
    candidates = _search_ranges(index, queries, n_ranges, radius, k, width)
    return _merged(candidates, k).selectExpr(
        "query_id", "int(place) AS rank", "vec_id", "score"
    )
