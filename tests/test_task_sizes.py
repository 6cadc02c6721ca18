"""Tests that task size is bounded rather than set by input size per core. All test data is synthetic."""

from __future__ import annotations

import pytest

from pitchledger.ingest.jobs import capture_snapshots
from pitchledger.ingest.store import SnapshotStore
from pitchledger.operators.joins import lookup
from pitchledger.plans.silver import (
    SOURCE_COLUMN_MAPPING,
    PLAYER_BASE_COLUMNS,
    silver_players,
)
from pitchledger.plans.warehouse import (
    BRONZE_PLAYERS,
    SILVER_PLAYERS,
    SILVER_TABLES,
    build_silver_tables,
    load_bronze_tables,
)
from pitchledger.registry import all_queries
from pitchledger.runtime import (
    SHUFFLE_PARTITION_CONFS,
    SMALL_TASK_BYTES,
    limit_task_size,
    min_shuffle_partitions,
)
from pitchledger.sources.catalog import Namespace
from tests.support import (
    assert_rows,
    enforce_max_rows_per_task,
    capture,
    day,
    run_with_partition_size_check,
    run_with_narrow_shuffles,
    settings,
    table,
)

QUERIES = all_queries()
MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"


def make_large_snapshot(spark):
    return spark.range(0, 32_000, 1, 16).selectExpr(
        "xxhash64(id) AS element", "DATE'2024-01-01' AS snapshot_date"
    )


def assert_written_in_parts(df):
    rows_per_file = [
        n_rows for _, n_rows in df.groupBy("_metadata.file_path").count().collect()
    ]
    assert sum(rows_per_file) == 32_000 and max(rows_per_file) <= 2_000


def test_limit_task_size_never_increases_limits_and_restores_on_outermost_exit(spark):
    with settings(spark, {MAX_PARTITION_BYTES_CONF: "2k"}):
        original_conf = {name: spark.conf.get(name) for name in SMALL_TASK_BYTES}
        with pytest.raises(InterruptedError), limit_task_size(spark):
            with limit_task_size(spark):
                pass
            assert {
                name: int(spark.conf.get(name)) for name in original_conf
            } == SMALL_TASK_BYTES | {MAX_PARTITION_BYTES_CONF: 2048}
            raise InterruptedError
        assert {name: spark.conf.get(name) for name in original_conf} == original_conf


def test_replace_table_splits_large_snapshot_across_tasks(spark, tiny_tasks):
    namespace = Namespace.scratch(spark)
    namespace.replace_table("picks", make_large_snapshot(spark))
    assert_written_in_parts(namespace.read("picks"))


def test_capture_daily_snapshots_bounds_partition_size(spark, tiny_tasks, tmp_path):
    rows, n_responses = run_with_partition_size_check(
        spark, QUERIES["capture_daily_snapshots"], tmp_path, "fixtures"
    )
    assert rows == [("fixtures", day(1), n_responses)]


def test_daily_refresh_without_players_bounds_partition_size(
    spark, tiny_tasks, tmp_path
):
    rows, _ = run_with_partition_size_check(
        spark, QUERIES["daily_refresh"], tmp_path, "fixtures"
    )
    assert rows == []


def test_refresh_pipeline_loads_all_partitions_into_bronze(spark, tiny_tasks, tmp_path):
    rows, n_responses = run_with_partition_size_check(
        spark, QUERIES["refresh_pipeline"], tmp_path, "fixtures"
    )
    assert rows == [("bronze_fixtures", 1, n_responses, day(1), day(1))]


def test_append_and_bronze_load_split_large_snapshot_across_tasks(
    spark, tiny_tasks, tmp_path
):
    store = SnapshotStore(spark, str(tmp_path))
    namespace = Namespace.scratch(spark)
    store.folders("my_picks").append(make_large_snapshot(spark))
    (bronze_table,) = load_bronze_tables(store, namespace)
    assert_written_in_parts(namespace.read(bronze_table))


def test_stream_ingest_picks_bounds_partition_size_for_pending_runs(
    spark, tiny_tasks, tmp_path
):
    rows, _ = run_with_partition_size_check(
        spark, QUERIES["stream_ingest_picks"], tmp_path, "bootstrap"
    )
    assert rows == []


def test_stream_ingest_players_bounds_partition_size(spark, tiny_tasks, tmp_path):
    rows, n_responses = run_with_partition_size_check(
        spark, QUERIES["stream_ingest_players"], tmp_path, "bootstrap"
    )
    assert len(set(rows)) == len(rows) == n_responses


def test_insert_and_overwrite_split_large_snapshot_across_tasks(
    spark, tiny_tasks, tmp_path
):
    folders = SnapshotStore(spark, str(tmp_path)).folders("my_picks")
    for _ in range(2):
        folders.update([str(day(1))], lambda existing: make_large_snapshot(spark))
        assert_written_in_parts(spark.read.parquet(folders.path))


def test_validate_landed_payloads_bounds_partition_size(spark, tiny_tasks, tmp_path):
    rows, n_responses = run_with_partition_size_check(
        spark, QUERIES["validate_landed_payloads"], tmp_path, "fixtures"
    )
    assert rows == [("fixtures", day(1), "ok", n_responses, n_responses)]


def test_archive_raw_payloads_bounds_partition_size(spark, tiny_tasks, tmp_path):
    rows, n_responses = run_with_partition_size_check(
        spark, QUERIES["archive_raw_payloads"], tmp_path, "bootstrap"
    )
    assert len(set(rows)) == len(rows) == n_responses


def test_replay_raw_archive_bounds_partition_size(spark, tiny_tasks, tmp_path):
    rows, n_responses = run_with_partition_size_check(
        spark, QUERIES["replay_raw_archive"], tmp_path, "bootstrap"
    )
    assert len(set(rows)) == len(rows) == n_responses


@pytest.mark.parametrize("setting", SHUFFLE_PARTITION_CONFS)
def test_min_shuffle_partitions_only_increases_count_and_restores_on_exit(
    spark, setting
):
    session = spark.newSession()
    session.conf.set(setting, "5")
    original_conf = [session.conf.get(name) for name in SHUFFLE_PARTITION_CONFS]
    for requested, expected in ((0, "5"), (3, "5"), (40, "40")):
        with pytest.raises(InterruptedError), min_shuffle_partitions(
            session, requested
        ):
            assert session.conf.get(setting) == expected
            raise InterruptedError
        assert [
            session.conf.get(name) for name in SHUFFLE_PARTITION_CONFS
        ] == original_conf


def test_daily_refresh_bounds_shuffle_partition_size(spark, tiny_tasks, tmp_path):
    rows, _ = run_with_narrow_shuffles(spark, QUERIES["daily_refresh"], tmp_path)
    assert rows == []


@pytest.mark.parametrize(
    "name", ["ingest_player_daily", "upsert_snapshot_days", "stream_ingest_players"]
)
def test_single_table_ingest_bounds_shuffle_partition_size(
    spark, tiny_tasks, tmp_path, name
):
    rows, n_responses = run_with_narrow_shuffles(spark, QUERIES[name], tmp_path)
    assert len(set(rows)) == len(rows) == n_responses


def test_refresh_pipeline_loads_all_shuffle_partitions_into_bronze(
    spark, tiny_tasks, tmp_path
):
    rows, n_responses = run_with_narrow_shuffles(
        spark, QUERIES["refresh_pipeline"], tmp_path
    )
    assert [row[1:] for row in rows] == 3 * [(1, n_responses, day(1), day(1))]


def test_archive_raw_payloads_bounds_shuffle_partition_size(
    spark, tiny_tasks, tmp_path
):
    rows, n_responses = run_with_narrow_shuffles(
        spark, QUERIES["archive_raw_payloads"], tmp_path
    )
    assert len(set(rows)) == len(rows) == n_responses


def test_replay_raw_archive_bounds_shuffle_partition_size(spark, tiny_tasks, tmp_path):
    rows, n_responses = run_with_narrow_shuffles(
        spark, QUERIES["replay_raw_archive"], tmp_path
    )
    assert len(set(rows)) == len(rows) == n_responses


def test_silver_player_trends_are_split_across_tasks(spark, tiny_tasks, monkeypatch):
    def silver_players_with_size_check(bronze_df):
        return enforce_max_rows_per_task(silver_players(bronze_df), 110_000)

    column_exprs = {
        SOURCE_COLUMN_MAPPING.get(name, name): "1"
        for name in (*PLAYER_BASE_COLUMNS, "league_id")
    } | {
        "id": "n DIV 2",
        "snapshot_date": "DATE'2024-01-01' + int(n % 2)",
        "selected_by_percent": "double(n % 2)",
    }
    history_df = (
        spark.range(300_000)
        .toDF("n")
        .selectExpr(*(f"{expr} AS {name}" for name, expr in column_exprs.items()))
    )
    namespace = Namespace.scratch(spark)
    namespace.replace_table(BRONZE_PLAYERS, history_df)
    monkeypatch.setitem(
        SILVER_TABLES, SILVER_PLAYERS, (silver_players_with_size_check, BRONZE_PLAYERS)
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert build_silver_tables(namespace) == [SILVER_PLAYERS]
    changes_df = (
        namespace.read(SILVER_PLAYERS)
        .groupBy("snapshot_date", "ownership_chg_1d")
        .count()
    )
    assert_rows(changes_df, [(day(1), None, 150_000), (day(2), 1.0, 150_000)])


def test_incremental_capture_bounds_payload_join_partition_size(
    spark, tmp_path, monkeypatch
):
    payload_joins = []

    def lookup_with_size_check(df, *args, **kwargs):
        joined_df = lookup(df, *args, **kwargs)
        if "payload" not in df.columns:
            return joined_df
        payload_joins.append(joined_df)
        return enforce_max_rows_per_task(joined_df, 11)

    matches = [{"id": 1, "news": "on " * 700}]
    captures = [
        capture("fixtures", matches, day=day_num, league=league)
        for day_num in (1, 2)
        for league in range(96)
    ]
    capture_snapshots(table(spark, "feed_payloads", captures[:100]), str(tmp_path))
    monkeypatch.setattr("pitchledger.ingest.store.lookup", lookup_with_size_check)
    monkeypatch.setattr("pitchledger.ingest.captures.MAX_TASK_TEXT_BYTES", 22 << 10)
    large_input_conf = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
    }
    with settings(spark, large_input_conf):
        store = capture_snapshots(
            table(spark, "feed_payloads", captures), str(tmp_path), days=[day(2)]
        )
    assert len(payload_joins) == 1
    assert_rows(
        store.row_counts(), [("fixtures", day(1), 96), ("fixtures", day(2), 96)]
    )
