"""Base class and shared helpers for streaming tables.

A capture may arrive weeks late and must still be processed, so no watermark could safely evict operator state.
State is therefore kept in the stored tables, where each micro-batch writes only its changes
and skewed keys can be split as in any batch job.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pitchledger.runtime import scratch_scope, limit_task_size

# Part of the storage layout of the append-only tables. A micro-batch reads only the buckets containing its keys.
NUM_BUCKETS = 8


def bucket_expr(*columns: str) -> str:
    """Build the SQL expression that hashes the key `columns` into the `bucket` partition column."""
    return f"int(pmod(xxhash64({', '.join(columns)}), {NUM_BUCKETS})) AS bucket"


class LiveTable(ABC):
    """A table stored at `path` whose content does not depend on arrival order, batch boundaries or restarts."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply row-level transformations to the stream, where they can be pushed down to the scan."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame) -> None:
        """Merge a prepared micro-batch. Must be idempotent, because an interrupted batch is replayed."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the table."""

    def follow(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query from its checkpoint, using `every` as the trigger interval or `availableNow` if unset."""
        writer = self.prepare(stream_df).writeStream.option(
            "checkpointLocation", f"{self.path}/checkpoint"
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.foreachBatch(self._absorb_batch).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the updated table."""
        with limit_task_size(stream_df.sparkSession):
            self.follow(stream_df).awaitTermination()
        return self.read()

    def _absorb_batch(self, batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.absorb(batch_df)
