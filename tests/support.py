"""Test helpers for building small tables and comparing results regardless of row order."""

from __future__ import annotations

import json
import math
import random
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from pitchledger.sources.tables import SCHEMAS

FIRST_DAY = date(2024, 1, 1)


def day(day_number: int) -> date:
    return FIRST_DAY + timedelta(days=day_number - 1)


def instant(day_number: int, hour: float = 6) -> datetime:
    return datetime.combine(day(day_number), time(), UTC) + timedelta(hours=hour)


def iso_timestamp(day_number: int, hour: float = 6) -> str:
    return instant(day_number, hour).isoformat()


def _to_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def _stamped(rows: Iterable[Mapping]) -> list[dict]:
    """Fill in missing snapshot metadata: league 1, and a date and timestamp derived from each row's `day`."""
    return [
        {
            "league_id": 1,
            "snapshot_date": day(row.get("day", 1)),
            "snapshot_ts": instant(row.get("day", 1)),
            **row,
        }
        for row in rows
    ]


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def table(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build an input table from `rows`, with default snapshot metadata and nulls in other missing columns."""
    return make_df(spark, SCHEMAS[table_name], _stamped(rows))


def add_input_file(
    data_dir: Path, table_name: str, rows: Iterable[Mapping] | pa.Table
) -> None:
    """Append `rows` as one Parquet file to the input table `table_name` in `data_dir`."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows
        if isinstance(rows, pa.Table)
        else _to_arrow_table(SCHEMAS[table_name], _stamped(rows))
    )
    # Write, then rename atomically, so a running stream never reads a partial file.
    pq.write_table(arrow_table, table_dir / "_incoming")
    (table_dir / "_incoming").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def capture(
    feed: str,
    body: object,
    day: int = 1,
    hour: float = 6,
    league: int = 1,
    entry: str | None = None,
) -> dict:
    """Build a `feed_payloads` row, serializing `body` to JSON unless it is a string or None."""
    payload = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "feed": feed,
        "snapshot_ts": instant(day, hour),
        "league_id": league,
        "entry_id": entry,
        "payload": payload,
    }


def bootstrap(*players: dict, **overrides: object) -> dict:
    """Build a valid bootstrap payload with one team, one position and a current gameweek."""
    return {
        "elements": list(players),
        "teams": [{"id": 1, "name": "Northport", "short_name": "NOR"}],
        "element_types": [{"id": 1, "singular_name_short": "GK"}],
        "events": [{"id": 3, "is_current": True}],
        **overrides,
    }


def make_squad_picks(
    squads: Mapping[str, Iterable[int]], day: int = 1, event: int = 1
) -> list[dict]:
    return [
        {
            "entry_id": entry,
            "day": day,
            "event": event,
            "slot": slot,
            "element": player_id,
            "multiplier": 1,
        }
        for entry, squad in squads.items()
        for slot, player_id in enumerate(squad, 1)
    ]


def _normalize_value(value: object) -> object:
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple[str, list[float]]:
    non_float_key = repr(
        ["number" if isinstance(value, float) else value for value in row]
    )
    return non_float_key, [round(value, 7) for value in row if isinstance(value, float)]


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect `result` as plain tuples in a deterministic order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(_normalize_value, result), key=_sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        matches = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert matches, f"found {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def run_duckdb(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query over the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that `df` has the same column names, column types and rows as the DuckDB result of `sql`."""
    expected = run_duckdb(data_dir, sql)
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    assert_rows(df, expected)


def get_file_mtimes(directory: str | Path) -> dict[str, int]:
    """Return the modification time of each part file under `directory`, for detecting rewrites."""
    return {
        str(path): path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")
    }


def get_final_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def enforce_max_rows_per_task(df: DataFrame, max_rows: int) -> DataFrame:
    """Return `df` with a check that fails any action in which a task receives more than `max_rows` rows."""
    row_index_expr = f"monotonically_increasing_id() % {1 << 33}"
    return df.where(
        f"assert_true({row_index_expr} < {max_rows}, 'A task got more than {max_rows} rows.') IS NULL"
    )


def run_with_partition_size_check(
    spark: SparkSession,
    query: Callable,
    data_dir: Path,
    feed: str,
    cores: int | None = None,
    shuffle_partitions: int | None = None,
    news: str | None = None,
) -> tuple[list[tuple], int]:
    """Run `query` on one file of responses and assert each cached partition is below the per-core response count.

    Returns the result rows and the number of responses. Each response is synthetic and holds one long record,
    whose text is random unless `news` is provided.
    """
    rows_per_core, cores, max_partition_sizes = (
        12,
        cores or spark.sparkContext.defaultParallelism,
        [],
    )
    records = [
        {"id": league, "news": news or random.Random(league).randbytes(1000).hex()}
        for league in range(rows_per_core * cores)
    ]
    bodies = (
        bootstrap(record) if feed == "bootstrap" else [record] for record in records
    )
    add_input_file(
        data_dir,
        "feed_payloads",
        [capture(feed, body, league=league) for league, body in enumerate(bodies)],
    )
    for table_name in ("roster", "player_snapshots"):
        add_input_file(data_dir, table_name, [])
    dataframe_cls = type(spark.range(0))
    original_unpersist = dataframe_cls.unpersist

    def measure_and_unpersist(df: DataFrame) -> None:
        partition_sizes = (
            df.selectExpr("spark_partition_id() AS part")
            .groupBy("part")
            .count()
            .collect()
        )
        max_partition_sizes.append(
            max((size for _, size in partition_sizes), default=0)
        )
        original_unpersist(df)

    with (
        patch.object(dataframe_cls, "unpersist", measure_and_unpersist),
        patch("pitchledger.ingest.captures.MAX_TASK_TEXT_BYTES", 22 << 10),
        settings(
            spark,
            {"spark.sql.shuffle.partitions": str(shuffle_partitions or 4 * cores)},
        ),
    ):
        result = collect_sorted_rows(query(spark, str(data_dir)))
    assert 0 < max(max_partition_sizes) < rows_per_core
    return result, len(records)


def run_with_narrow_shuffles(
    spark: SparkSession, query: Callable, data_dir: Path
) -> tuple[list[tuple], int]:
    """Call `run_with_partition_size_check` on bootstrap responses, with a default of one shuffle partition."""
    return run_with_partition_size_check(
        spark, query, data_dir, "bootstrap", cores=8, shuffle_partitions=1
    )
