"""Directory and marker file utilities for any file system available through the session's Hadoop configuration."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

READY_MARKER = "ready"
DONE_MARKER = "done"

_application_dirs: dict[tuple[str, str], str] = {}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in `directory`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_marker(spark: SparkSession, directory: str, marker: str) -> None:
    """Create an empty file named `marker` in `directory`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{directory}/{marker}")
    fs.create(hadoop_path).close()


def get_application_dir(spark: SparkSession, parent: str) -> str:
    """Return this application's directory under `parent`, created on first use and deleted on application exit."""
    key = (spark.sparkContext.applicationId, parent)
    if key not in _application_dirs:
        application_dir = f"{parent}/pitchledger-{uuid.uuid4().hex}"
        fs, hadoop_path = _resolve_hadoop_path(spark, application_dir)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _application_dirs[key] = application_dir
    return _application_dirs[key]


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging path under `parent` that is deleted if the block succeeds and kept if it fails."""
    staging_dir = f"{parent}/{uuid.uuid4().hex}"
    yield staging_dir
    # Delete the marker first, so a partially deleted directory is never treated as ready.
    for path in (f"{staging_dir}/{READY_MARKER}", staging_dir):
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)


def list_pending_staging_dirs(spark: SparkSession, parent: str) -> list[str]:
    """List the staging directories under `parent` that have a ready marker but no done marker."""
    contents = {
        f"{parent}/{name}": list_dir(spark, f"{parent}/{name}")
        for name in list_dir(spark, parent)
    }
    return [
        directory
        for directory, names in contents.items()
        if READY_MARKER in names and DONE_MARKER not in names
    ]
