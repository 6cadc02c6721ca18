from __future__ import annotations

from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest

from pitchledger.operators.graphs import connected_components, find_roots, page_rank
from pitchledger.runtime import (
    CHECKPOINT_DIR_CONF,
    checkpoint,
    run_concurrently,
    scratch_scope,
    get_shared_dir,
)


def test_checkpoints_are_written_to_shared_dir(spark):
    checkpointed = checkpoint(spark.range(5))
    assert checkpointed.count() == 5
    assert all(
        spark.conf.get(CHECKPOINT_DIR_CONF) in path
        for path in checkpointed.inputFiles()
    )


def test_scratch_scope_removes_only_its_own_checkpoints(spark):
    def checkpoint_exists(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    unscoped_df = checkpoint(spark.range(1))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, [partial(checkpoint, spark.range(1))])
        assert checkpoint_exists(scoped_df)
    assert checkpoint_exists(unscoped_df) and not checkpoint_exists(scoped_df)


@pytest.mark.parametrize(
    ("loop", "columns"),
    [
        (connected_components, ["id AS a", "(id + 1) % 9 AS b"]),
        (find_roots, ["id AS node", "nullif(id - 1, -1) AS parent"]),
        (
            partial(page_rank, steps=5, damping=0.85),
            ["id AS source", "(id + 1) % 9 AS target", "1L AS weight"],
        ),
    ],
)
def test_iterative_operators_clean_up_intermediate_checkpoints(spark, loop, columns):
    def get_checkpoint_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    with scratch_scope(spark):
        edges = checkpoint(spark.range(9).selectExpr(*columns))
        result = loop(edges)
        assert set(get_checkpoint_dir(edges).parent.iterdir()) == {
            get_checkpoint_dir(edges),
            get_checkpoint_dir(result),
        }
        assert edges.count() == result.count() == 9


def test_shared_dir_has_no_local_fallback_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf), "get", lambda self, name, default=None: default
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert get_shared_dir(spark)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        get_shared_dir(spark)


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, (spark.range(size).count for size in (3, 1, 2))) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, partial(divmod, 1, 0)])
