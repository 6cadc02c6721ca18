from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pitchledger.runtime import SMALL_TASK_BYTES
from pitchledger.session import build_session
from pitchledger.sources.tables import SCHEMAS
from tests.odd_tables import write_edge_case_tables
from tests.support import add_input_file, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Deliberately far from UTC: results must not depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    input_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(input_dir, seed=1)
    return str(input_dir)


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    input_dir = tmp_path_factory.mktemp("empty")
    for table_name in SCHEMAS:
        add_input_file(input_dir, table_name, [])
    return str(input_dir)


@pytest.fixture
def tiny_tasks(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Lower the task size thresholds so that a few kilobytes are treated as a large table."""
    for key in SMALL_TASK_BYTES:
        monkeypatch.setitem(SMALL_TASK_BYTES, key, 8 << 10)
    # By default AQE coalesces partitions to at least 1 MB, regardless of the advisory size.
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    ):
        yield
