"""Tables stored as Hive-style partition directories, readable by any Parquet or JSON reader."""

from __future__ import annotations

import secrets
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchledger.operators.evolution import union_with_schema_evolution
from pitchledger.operators.joins import lookup
from pitchledger.runtime import run_concurrently, empty_dataframe, limit_task_size
from pitchledger.sources import filesystem


def rebalance_for_write(df: DataFrame, partition_col: str) -> DataFrame:
    """Rebalance rows for a partitioned write, splitting large partitions across tasks and coalescing small ones."""
    return df.hint("rebalance", partition_col)


class PartitionedParquetTable:
    """A partitioned Parquet table with an explicit schema. Concurrent writers are not supported."""

    file_format = "parquet"
    options: dict[str, str] = {}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_col: str = "snapshot_date",
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition = partition_col
        self._staging = f"{path}/_staging"

    def stored_partitions(self) -> list[str]:
        """List the partition values that have a directory, in ascending order."""
        prefix = f"{self.partition}="
        names = filesystem.list_dir(self.spark, self.path)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in `df` as sorted strings."""
        return sorted(
            str(value) for (value,) in df.select(self.partition).distinct().collect()
        )

    def within(self, partitions: Collection[str]) -> Column:
        """Build a predicate that matches the rows in `partitions`."""
        return F.expr(f"string({self.partition})").isin(list(partitions))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read `partitions`, or the whole table by default. Return an empty DataFrame if none exist."""
        existing_partitions = [
            value
            for value in self.stored_partitions()
            if partitions is None or value in partitions
        ]
        if not existing_partitions:
            return empty_dataframe(self.spark, self.schema)
        return self._load([self._folder(value) for value in existing_partitions])

    def unseen(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return the rows of `df` whose key is not in the table yet. Use this to make appends idempotent."""
        if not self.stored_partitions():
            return df
        return lookup(
            df,
            self.read(self.partitions_of(df)).select(*key_cols),
            key_cols,
            "left_anti",
        )

    def append(self, df: DataFrame, *, grouped: bool = False) -> None:
        """Append `df` as new files. Set `grouped` to skip the shuffle if it is already clustered by partition."""
        df = df if grouped else rebalance_for_write(df, self.partition)
        writer = self._writer(df, "append").partitionBy(self.partition)
        # Use a random attempt ID: with the default, this commit would also publish files left by a killed writer.
        self._save(
            writer.option(
                "mapreduce.job.application.attempt.id", 1 + secrets.randbits(30)
            ),
            self.path,
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, which must not be derived from this table."""
        self._overwrite(rebalance_for_write(df, self.partition))

    def update(
        self, partitions: Collection[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite `partitions` by applying `transform` to their existing rows, leaving other files untouched.

        Overwriting a directory is not atomic, and the retained rows have no other copy. The new data is
        therefore staged first, so `recover` can complete the overwrite if the job fails partway through.
        """
        self.recover()
        if not partitions:
            return
        replaced_partitions = set(partitions).intersection(self.stored_partitions())
        updated_df = transform(self.read(replaced_partitions))
        if not replaced_partitions:
            self.overwrite(updated_df)
            return
        with filesystem.staging_folder(self.spark, self._staging) as staging_dir:
            self._save(
                rebalance_for_write(updated_df, self.partition).write.format("parquet"),
                f"{staging_dir}/rows",
            )
            for value in replaced_partitions:
                filesystem.write_marker(self.spark, f"{staging_dir}/replaces", value)
            filesystem.write_marker(self.spark, staging_dir, filesystem.READY_MARKER)
            self._swap_in(staging_dir)

    def upsert(
        self, df: DataFrame, key_cols: Sequence[str], partitions: Collection[str]
    ) -> None:
        """Upsert `df` on `key_cols`. Both the incoming rows and those they replace must be in `partitions`."""
        keys_df = df.select(*key_cols).distinct()
        self.update(
            partitions,
            lambda existing_df: lookup(
                existing_df, keys_df, key_cols, "left_anti"
            ).unionByName(df),
        )

    def recover(self) -> None:
        """Finish any update that an earlier run staged but did not complete."""
        for staging_dir in filesystem.list_pending_staging_dirs(
            self.spark, self._staging
        ):
            self._swap_in(staging_dir)
            filesystem.write_marker(self.spark, staging_dir, filesystem.DONE_MARKER)

    def _swap_in(self, staging_dir: str) -> None:
        staged_df = self.spark.read.parquet(f"{staging_dir}/rows")
        self._overwrite(staged_df)
        replaced_partitions = filesystem.list_dir(self.spark, f"{staging_dir}/replaces")
        for empty_partition in set(replaced_partitions).difference(
            self.partitions_of(staged_df)
        ):
            self._writer(staged_df.drop(self.partition).limit(0), "overwrite").save(
                self._folder(empty_partition)
            )

    def _overwrite(self, df: DataFrame) -> None:
        writer = self._writer(df, "overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        self._save(writer.partitionBy(self.partition), self.path)

    def _folder(self, value: str) -> str:
        return f"{self.path}/{self.partition}={value}"

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format(self.file_format).options(
            basePath=self.path, **self.options
        )

    def _writer(self, df: DataFrame, mode: str) -> DataFrameWriter:
        return df.write.format(self.file_format).options(**self.options).mode(mode)

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        with limit_task_size(self.spark):
            writer.save(path)

    def _load(self, partition_dirs: list[str]) -> DataFrame:
        return self._reader().schema(self.schema).load(partition_dirs)


class PartitionedJsonTable(PartitionedParquetTable):
    """A partitioned table of gzipped UTF-8 JSON Lines files that preserves strings and microsecond precision."""

    file_format = "json"
    options = {
        "compression": "gzip",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }


class EvolvingSnapshotTable(PartitionedParquetTable):
    """A date-partitioned Parquet table whose columns and types may differ between partitions.

    The schema is inferred from the files. `schema` is only used when there are no files to read.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str = "snapshot_date date"
    ) -> None:
        super().__init__(spark, path, schema)

    def _load(self, partition_dirs: list[str]) -> DataFrame:
        history_df = self._merged(partition_dirs) or union_with_schema_evolution(
            self._load_by_schema(partition_dirs)
        )
        return history_df.withColumn(self.partition, F.expr(f"date({self.partition})"))

    def _merged(self, paths: list[str]) -> DataFrame | None:
        """Read `paths` in one scan with schema merging, or return None if their column types conflict."""
        try:
            return self._reader().option("mergeSchema", True).load(paths)
        except (PySparkException, Py4JJavaError) as error:
            if "CANNOT_MERGE" not in str(error):
                raise
            return None

    def _schemas(self, path: str) -> list[tuple[StructType, str]]:
        """Return one (schema, path) pair for `path`, or one per file if the file schemas cannot be merged."""
        if merged_df := self._merged([path]):
            return [(merged_df.schema, path)]
        files = (
            name
            for name in filesystem.list_dir(self.spark, path)
            if not name.startswith(("_", "."))
        )
        return [pair for name in files for pair in self._schemas(f"{path}/{name}")]

    def _load_by_schema(self, partition_dirs: list[str]) -> list[DataFrame]:
        """Build one scan per distinct schema, so the plan grows with schema drift rather than partition count."""
        paths_by_schema: dict[StructType, list[str]] = defaultdict(list)
        for pairs in run_concurrently(
            self.spark,
            (partial(self._schemas, directory) for directory in partition_dirs),
        ):
            for schema, path in pairs:
                paths_by_schema[schema].append(path)
        return [
            self._reader().schema(schema).load(paths)
            for schema, paths in paths_by_schema.items()
        ]
