from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pitchledger.operators.evolution import union_with_schema_evolution
from pitchledger.sources.folders import PartitionedParquetTable, EvolvingSnapshotTable
from tests.support import assert_rows, day, make_df

SCHEMA = "id bigint, snapshot_date date"


def write_day(root, day_number, file_stem="part-0", **columns):
    partition_dir = root / f"snapshot_date={day(day_number)}"
    partition_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), partition_dir / f"{file_stem}.parquet")


def test_read_merges_schemas_across_partitions(spark, tmp_path):
    write_day(
        tmp_path,
        1,
        cost=[41],
        starts=[3],
        news=pa.nulls(1),
        rank=pa.array([None], pa.string()),
    )
    write_day(
        tmp_path,
        2,
        cost=[41.5],
        starts=["x"],
        news=["Knock"],
        rank=pa.array([2], pa.int32()),
    )
    write_day(tmp_path, 2, "part-1", cost=[7], rank=[2**40], minutes=[90])
    history_df = EvolvingSnapshotTable(spark, str(tmp_path)).read()
    assert_rows(
        history_df.select("snapshot_date", "cost", "starts", "news", "rank", "minutes"),
        [
            (day(1), 41.0, "3", None, None, None),
            (day(2), 41.5, "x", "Knock", 2, None),
            (day(2), 7.0, None, None, 2**40, 90),
        ],
    )


def test_union_widens_arrays_of_structs_field_by_field(spark):
    old_df = make_df(
        spark,
        "stats array<struct<value: bigint>>, tags array<string>",
        [([{"value": 1}, None], ["a"])],
    )
    new_df = make_df(
        spark,
        "stats array<struct<name: string, value: double>>, tags string",
        [([{"name": "xg", "value": 0.5}], "b")],
    )
    assert_rows(
        union_with_schema_evolution([old_df, new_df]),
        [([(1.0, None), None], '["a"]'), ([(0.5, "xg")], "b")],
    )


def test_missing_table_reads_as_empty(spark, tmp_path):
    assert (
        PartitionedParquetTable(spark, str(tmp_path / "nothing"), SCHEMA)
        .read()
        .collect()
        == []
    )


def test_update_interrupted_during_overwrite_recovers_without_data_loss(
    spark, tmp_path, monkeypatch
):
    table = PartitionedParquetTable(spark, str(tmp_path), SCHEMA)
    table.append(make_df(spark, SCHEMA, [(1, day(1)), (2, day(2))]))

    def truncate_partition_and_fail(self, df):
        make_df(spark, "id bigint", []).write.mode("overwrite").parquet(
            f"{tmp_path}/snapshot_date={day(1)}"
        )
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(
            PartitionedParquetTable, "_overwrite", truncate_partition_and_fail
        )
        table.update(
            [str(day(1))], lambda df: df.union(make_df(spark, SCHEMA, [(3, day(1))]))
        )
    assert_rows(table.read().select("id"), [(2,)])

    table.update(
        [str(day(1))], lambda df: df.union(make_df(spark, SCHEMA, [(4, day(1))]))
    )
    table.recover()
    assert_rows(table.read().select("id"), [(1,), (2,), (3,), (4,)])
    assert_rows(spark.read.parquet(str(tmp_path)), table.read())


def test_append_does_not_commit_temporary_files_from_killed_writer(spark, tmp_path):
    write_day(
        tmp_path / "_temporary" / "0" / "task_202401010000_0001_m_000000", 1, id=[1]
    )
    table = PartitionedParquetTable(spark, str(tmp_path), SCHEMA)
    table.append(table.unseen(make_df(spark, SCHEMA, [(1, day(1))]), ["id"]))
    table.append(
        table.unseen(make_df(spark, SCHEMA, [(1, day(1)), (2, day(1))]), ["id"])
    )
    assert_rows(table.read().select("id"), [(1,), (2,)])
