"""A merge-on-read table with one row per key, where upserts write only the changed rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchledger.operators.joins import lookup
from pitchledger.runtime import checkpoint
from pitchledger.sources.folders import PartitionedParquetTable

SETTLED, RECENT = "settled", "recent"


class MergeOnReadTable:
    """A table that appends changed rows with an increasing revision number and reads the latest revision per key.

    After `compact_every` revisions, changes are compacted into the base (`SETTLED`) tier to limit the file count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        compact_every: int = 64,
    ) -> None:
        self._key = key
        self._columns = StructType.fromDDL(schema).names
        self._compact_every = compact_every
        self._files = PartitionedParquetTable(
            spark, path, f"{schema}, revision bigint, tier string", "tier"
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        recent_df = self._files.read([RECENT])
        unchanged_df = lookup(
            self._files.read([SETTLED]),
            recent_df.select(*self._key),
            self._key,
            "left_anti",
        )
        return unchanged_df.select(*self._columns).unionByName(self._latest(recent_df))

    def upsert(
        self, df: DataFrame, combine: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Upsert `df`, which must have unique keys. Matching rows are replaced, or merged using `combine` if given."""
        self._files.recover()
        if not self._files.stored_partitions():
            self._files.append(self._stamped(df, 0, SETTLED), grouped=True)
            return
        df = checkpoint(df.select(*self._columns))
        existing_df = checkpoint(
            self._latest(
                lookup(
                    self._files.read(), df.select(*self._key), self._key, "left_semi"
                )
            )
        )
        updated_df = (
            combine(df.unionByName(existing_df)).select(*self._columns)
            if combine
            else df
        )
        (revision,) = (
            self._files.read([RECENT])
            .selectExpr("coalesce(max(revision), 0) + 1")
            .first()
        )
        self._files.append(
            self._stamped(updated_df.subtract(existing_df), revision, RECENT),
            grouped=True,
        )
        if revision >= self._compact_every:
            self._files.update(
                [SETTLED, RECENT], lambda _: self._stamped(self.read(), 0, SETTLED)
            )

    def _latest(self, revisions_df: DataFrame) -> DataFrame:
        value_cols_sql = ", ".join(
            name for name in self._columns if name not in self._key
        )
        latest_df = revisions_df.groupBy(*self._key).agg(
            F.expr(f"max_by(struct({value_cols_sql}), revision) AS latest")
        )
        return latest_df.select(*self._key, "latest.*").select(*self._columns)

    def _stamped(self, df: DataFrame, revision: int, tier: str) -> DataFrame:
        return df.selectExpr(
            *self._columns, f"{revision}L AS revision", f"'{tier}' AS tier"
        )
