"""Utilities for shared scratch space, reliable checkpoints, task sizing and concurrent job submission."""

from __future__ import annotations

import math
import re
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from pitchledger.sources import filesystem

Result = TypeVar("Result")

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
COALESCE_CACHE_CONF = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
SHUFFLE_PARTITION_CONFS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)
MIN_COALESCED_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.minPartitionNum"
MAX_CONCURRENT_JOBS = 12
ROWS_PER_PARTITION = 100_000
SMALL_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 8 << 20,
    "spark.sql.files.openCostInBytes": 1 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 32 << 20,
}

_cache_planning_lock = threading.Lock()
_conf_override_lock = threading.Lock()
_override_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_confs: dict[tuple[SparkSession, str], str | None] = {}
_scratch_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return a directory accessible to all executors. It must be configured unless Spark is running locally."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] not in ("local", "local-cluster"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share."
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, cleaned up when the `scratch_scope` or application ends."""
    parent = _scratch_scope_dir.get() or filesystem.get_application_dir(
        spark, get_shared_dir(spark)
    )
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's scratch directories and checkpoints on success, so they don't accumulate in streaming jobs."""
    with filesystem.staging_folder(
        spark, filesystem.get_application_dir(spark, get_shared_dir(spark))
    ) as scratch_dir:
        token = _scratch_scope_dir.set(scratch_dir)
        try:
            yield
        finally:
            _scratch_scope_dir.reset(token)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Blocks may overlap: the last to exit restores the original values."""
    with _conf_override_lock:
        for key, value in settings.items():
            _original_confs.setdefault((spark, key), spark.conf.get(key, None))
            _override_ref_counts[spark, key] += 1
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _conf_override_lock:
            for key in settings:
                _override_ref_counts[spark, key] -= 1
                if _override_ref_counts[spark, key]:
                    continue
                del _override_ref_counts[spark, key]
                if (original_value := _original_confs.pop((spark, key))) is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original_value)


def _parse_byte_size(size: str) -> int:
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(amount) << 10 * "bkmgtp".index(unit)


def limit_task_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the task size settings at `SMALL_TASK_BYTES`, keeping any lower session values.

    Spark sizes tasks by compressed bytes. Daily snapshots are ten to twenty times larger in memory, so a task of
    the default size would sort or cache gigabytes.
    """
    sizes = {
        key: min(limit, _parse_byte_size(spark.conf.get(key, str(limit))))
        for key, limit in SMALL_TASK_BYTES.items()
    }
    return overridden(spark, {key: str(size) for key, size in sizes.items()})


def min_shuffle_partitions(
    spark: SparkSession, min_partitions: int
) -> AbstractContextManager[None]:
    """Temporarily raise the shuffle partition count to `min_partitions`, keeping any higher session value.

    Adaptive query execution (AQE) coalesces small partitions in an aggregation, but never splits large ones.
    """
    current_confs = {key: spark.conf.get(key) for key in SHUFFLE_PARTITION_CONFS}
    return overridden(
        spark,
        {
            key: str(max(min_partitions, int(value)))
            for key, value in current_confs.items()
            if value
        },
    )


def min_coalesced_partitions(
    spark: SparkSession, min_partitions: int
) -> AbstractContextManager[None]:
    """Temporarily stop AQE from coalescing shuffles below `min_partitions`, unless the partitions would be tiny.

    AQE coalesces by compressed size, so it would otherwise reduce highly compressible text to one task per core.
    """
    current_min = int(
        spark.conf.get(MIN_COALESCED_PARTITIONS_CONF, None)
        or spark.sparkContext.defaultParallelism
    )
    return overridden(
        spark,
        (
            {MIN_COALESCED_PARTITIONS_CONF: str(min_partitions)}
            if min_partitions > current_min
            else {}
        ),
    )


def size_shuffles_for(
    spark: SparkSession, dfs: Iterable[DataFrame]
) -> AbstractContextManager[None]:
    """Eagerly count `dfs` and apply `min_shuffle_partitions` with one partition per `ROWS_PER_PARTITION` rows."""
    return min_shuffle_partitions(
        spark, math.ceil(sum(df.count() for df in dfs) / ROWS_PER_PARTITION)
    )


def _write_and_reload(path: str, rows: DataFrame) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialise `rows` as Parquet in the shared directory, so the result survives executor loss.

    Unlike `DataFrame.checkpoint`, Parquet is compressed, supports column pruning and gives the planner size statistics.
    """
    return _write_and_reload(new_scratch_path(rows.sparkSession, "checkpoint"), rows)


def keeping_only_result(loop: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an iterative operator to checkpoint its final result and delete its intermediate checkpoints."""

    @wraps(loop)
    def wrapper(rows: DataFrame, /, *args: Any, **kwargs: Any) -> DataFrame:
        path = new_scratch_path(rows.sparkSession, "checkpoint")
        with scratch_scope(rows.sparkSession):
            return _write_and_reload(path, loop(rows, *args, **kwargs))

    return wrapper


def checkpoint_and_aggregate(rows: DataFrame, agg_expr: str) -> tuple[DataFrame, Any]:
    """Checkpoint `rows` and return the result with the value of the SQL aggregate `agg_expr` over it.

    An `Observation` would avoid the extra scan, but in Spark 4.1 it leaves the session unable to serialise ML models.
    """
    checkpointed_df = checkpoint(rows)
    return checkpointed_df, checkpointed_df.selectExpr(agg_expr).collect()[0][0]


def _persist_coalesced(rows: DataFrame) -> None:
    """Persist `rows` with AQE coalescing. By default a cached shuffle keeps empty partitions, slowing every read."""
    conf = rows.sparkSession.conf
    with _cache_planning_lock:
        original_value = conf.get(COALESCE_CACHE_CONF)
        conf.set(COALESCE_CACHE_CONF, "true")
        try:
            rows.persist()
        finally:
            conf.set(COALESCE_CACHE_CONF, original_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a block. Lost partitions are recomputed from their lineage.

    The cache is materialised eagerly; otherwise concurrent readers would each compute it on separate executors.
    It stores strings uncompressed, so it is built and read under `limit_task_size`.
    """
    with limit_task_size(rows.sparkSession):
        _persist_coalesced(rows)
        try:
            rows.count()
            yield rows
        finally:
            rows.unpersist()


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune, unlike one created from an empty Python list."""
    return spark.sql(
        f"SELECT blank.* FROM (SELECT CAST(NULL AS struct<{schema}>) AS blank) LIMIT 0"
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a file scan across all cores if it would use at most half of them. Larger inputs are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() > parallelism
        else df.repartition(parallelism)
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Wrapping each action separately gives it its own copy of the caller's job group and scratch scope.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
