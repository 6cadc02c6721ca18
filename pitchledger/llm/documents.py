"""Document DataFrame utilities shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchledger.llm.batches import SLICE_BYTES, split_batches
from pitchledger.llm.bloom import BloomFilter
from pitchledger.operators.joins import lookup
from pitchledger.runtime import checkpoint, checkpoint_and_aggregate

# Composite key that identifies a document even when ids are null or duplicated.
DOC_KEY = ["doc_id", "text_hash"]
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def key_columns() -> list[Column]:
    """Return the `DOC_KEY` columns, derived from `doc_id` and `text`."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def map_column(
    df: DataFrame,
    column: str,
    map_fn: Callable[[pa.Array], Mapping[str, pa.Array | np.ndarray]],
    schema: str,
    target_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace a string or binary `column` with the output columns of `map_fn`, in batches of about `target_bytes`."""

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, column, target_bytes):
            passthrough_cols = {
                name: batch[name] for name in batch.schema.names if name != column
            }
            yield pa.record_batch(passthrough_cols | map_fn(batch[column]))

    return df.mapInArrow(
        map_batches, StructType([*df.drop(column).schema, *StructType.fromDDL(schema)])
    )


def checkpoint_with_small_batches(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame that processes text in Python, temporarily reducing the Arrow batch size.

    Each batch is buffered off-heap several times on its way to the Python worker, so small batches limit memory use.
    """
    conf = df.sparkSession.conf
    original_batch_bytes = conf.get(ARROW_BATCH_BYTES_CONF)
    conf.set(ARROW_BATCH_BYTES_CONF, 2 * SLICE_BYTES)
    try:
        return checkpoint(df)
    finally:
        conf.set(ARROW_BATCH_BYTES_CONF, original_batch_bytes)


def hash_sample(df: DataFrame, size: int, *key_cols: str) -> DataFrame:
    """Deterministically sample at most `size` rows by hashing `key_cols`."""
    uniform_hash = F.shiftrightunsigned(F.xxhash64(*key_cols), 11) / 2.0**53
    return (
        df.filter(uniform_hash * df.count() < 2 * size + 20)
        .orderBy(uniform_hash, *key_cols)
        .limit(size)
    )


def sample_labels(labels: DataFrame, max_per_label: int) -> DataFrame:
    """Sample up to `max_per_label` distinct ids for each `label` (0 and 1). Null ids and other labels are ignored."""
    valid_labels = checkpoint(
        labels.filter("doc_id IS NOT NULL")
        .selectExpr("doc_id", "int(label) AS label")
        .distinct()
    )
    negatives, positives = (
        hash_sample(
            valid_labels.filter(F.col("label") == label), max_per_label, "doc_id"
        )
        for label in (0, 1)
    )
    return negatives.unionByName(positives)


def join_texts(sample: DataFrame, docs: DataFrame) -> DataFrame:
    """Join `text` onto a bounded `sample` of ids, which is broadcast. Ids with multiple texts get `max(text)`."""
    matched_docs = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return matched_docs.groupBy(*sample.columns).agg(
        F.expr("coalesce(max(text), '') AS text")
    )


def remove_documents(docs: DataFrame, removals: DataFrame) -> DataFrame:
    """Drop the rows of `docs` whose `DOC_KEY` is in `removals`, keeping one row per key where `spare_one` is true.

    A Bloom filter excludes nearly all other documents from the join, so their texts are not shuffled.
    """
    removals, n_dedup_keys = checkpoint_and_aggregate(
        removals.groupBy(*DOC_KEY).agg(F.expr("bool_or(spare_one) AS spare_one")),
        "count_if(spare_one)",
    )
    keyed_docs = docs.select(F.struct("*").alias("document"), *key_columns())
    candidates, unmatched = BloomFilter(removals, *DOC_KEY).split(keyed_docs, *DOC_KEY)
    joined = lookup(candidates, removals, DOC_KEY)
    retained_dfs = [unmatched, joined.filter("spare_one IS NULL")]
    if n_dedup_keys:
        retained_dfs.append(joined.filter("spare_one").dropDuplicates(DOC_KEY))
    return reduce(DataFrame.union, (df.select("document.*") for df in retained_dfs))
