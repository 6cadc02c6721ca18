"""Pack document pieces into as few fixed-size training sequences as possible.

Only the length histogram is collected to the driver. The resulting plan assigns a slot to the n-th piece of each
length, so pieces only need to be numbered within their length and joined to the plan.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.llm.documents import checkpoint_with_small_batches
from pitchledger.llm.patterns import Pattern, plan_patterns
from pitchledger.runtime import checkpoint

SLOT_COLUMNS = (
    "length",
    "first_rank",
    "n_pieces",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def build_slot_table(plan: Mapping[Pattern, int]) -> pa.Table:
    """Build one row per pattern and distinct length, with the range of piece ranks assigned to it."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern, repeats in sorted(plan.items(), reverse=True):
        offset = 0
        for length, per_sequence in Counter(pattern).items():
            slots.append(
                (
                    length,
                    next_rank[length],
                    per_sequence * repeats,
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += per_sequence * repeats
            offset += per_sequence * length
        sequence_id += repeats
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(SLOT_COLUMNS)).T),
        names=SLOT_COLUMNS,
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset` so that no sequence exceeds `capacity`.

    Raises ValueError if a `length` is null or not between 1 and `capacity`. Existing `sequence_id` and `offset`
    columns are replaced; all others pass through unchanged. Duplicate rows are packed separately, pieces of equal
    length are interchangeable, and empty input produces an empty result. Pieces are numbered within each partition,
    which avoids shuffling all pieces of one length to a single task.
    """
    numbered = checkpoint_with_small_batches(
        pieces.drop("sequence_id", "offset")
        .select(F.struct("*").alias("row"), "length")
        .sortWithinPartitions("length")
        .selectExpr(
            "*",
            "spark_partition_id() AS lane",
            "monotonically_increasing_id() AS serial",
        )
    )
    rank_offsets = checkpoint(
        numbered.groupBy("length", "lane")
        .agg(F.expr("count(*) AS count"), F.expr("min(serial) AS first_serial"))
        .selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY length ORDER BY lane) - count - first_serial AS shift",
        )
    )

    histogram = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    for length, count in rank_offsets.groupBy(valid_length).sum("count").collect():
        if length is None:
            raise ValueError(
                f"{count} pieces do not have a length between 1 and {capacity}."
            )
        histogram[length] = count
    slots = pieces.sparkSession.createDataFrame(
        build_slot_table(plan_patterns(histogram))
    )

    # Full-length pieces hold much of the data but need only one rank offset per partition, so join them separately
    # to avoid a shuffle. The remaining rank offsets grow with the data and are never broadcast.
    is_full = F.col("length") == capacity
    full_pieces = numbered.filter(is_full).join(
        checkpoint(rank_offsets.filter(is_full)), ["length", "lane"]
    )
    short_pieces = numbered.filter(~is_full).join(
        rank_offsets.hint("shuffle_hash"), ["length", "lane"]
    )
    return (
        full_pieces.unionByName(short_pieces)
        .join(F.broadcast(slots), "length")
        .withColumn("place", F.expr("serial + shift - first_rank"))
        .filter("0 <= place AND place < n_pieces")
        .selectExpr(
            "row.*",
            "first_sequence + place DIV per_sequence AS sequence_id",
            "first_offset + place % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its pieces' concatenated `ids`, `doc_ids` and `lengths` in offset order."""
    grouped = packed.groupBy("sequence_id").agg(
        F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
        ).alias("pieces")
    )
    return grouped.selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, binary(''), (joined, more) -> concat(joined, more)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
    )
