"""Storage layout for the capture job's output.

<root>/<table>/snapshot_date=<day>/          Parquet rows of the eight daily tables
<root>/raw/snapshot_date=<day>/              gzipped JSON: each league's raw bootstrap response
<root>/quarantine/snapshot_date=<day>/       gzipped JSON: invalid responses, with the reason
<root>/receipts/<table>/month=<yyyy-mm>/     commit log: the capture stored for each league, entry and day
<root>/handled/month=<yyyy-mm>/              keys of processed responses, with their run's gameweek
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchledger.functions.parsing import to_utc_date
from pitchledger.ingest.captures import (
    CAPTURE_KEY,
    CAPTURE_SCOPE,
    RUN_KEY,
    in_portions,
    deduplicate_captures,
    filter_by_days,
)
from pitchledger.ingest.tables import DAILY_TABLES, LEAGUE_SCOPE, DailyTable
from pitchledger.operators.evolution import (
    find_type_conflicts,
    union_all,
    union_with_schema_evolution,
)
from pitchledger.operators.joins import lookup
from pitchledger.runtime import (
    cached,
    checkpoint,
    checkpoint_and_aggregate,
    run_concurrently,
    size_shuffles_for,
    limit_task_size,
)
from pitchledger.sources.folders import (
    PartitionedParquetTable,
    PartitionedJsonTable,
    EvolvingSnapshotTable,
)
from pitchledger.sources.tables import SCHEMAS, SNAPSHOT_TIME_FIELDS

RECEIPT_SCHEMA = (
    f"league_id bigint, entry_id string, {SNAPSHOT_TIME_FIELDS}, month string"
)
PROCESSED_SCHEMA = f"feed string, event bigint, {RECEIPT_SCHEMA}"
MONTH_EXPR = "left(string(snapshot_date), 7) AS month"
ARCHIVE_SCHEMA = (
    "league_id bigint, snapshot_ts timestamp, payload string, snapshot_date date"
)
QUARANTINE_SCHEMA = f"{SCHEMAS['feed_payloads']}, reason string, snapshot_date date"


def _distinct_months(days: Iterable[str]) -> set[str]:
    return {day[:7] for day in days}


def _replace_rows(
    target: EvolvingSnapshotTable,
    updates: DataFrame,
    replace_keys: DataFrame,
    days: list[str],
) -> None:
    """Replace the stored rows that match `replace_keys` with `updates`, which must fall within `days`.

    A partition is only rewritten if it has rows to replace or a column changes type. Otherwise the new rows are
    appended, so loading a day one league at a time never rewrites it.
    """
    target.recover()
    if set(days).isdisjoint(target.stored_partitions()):
        target.append(updates, grouped=len(days) == 1)
        return
    replace_keys, key_cols, stored = (
        checkpoint(replace_keys.distinct()),
        replace_keys.columns,
        target.read(days),
    )
    if find_type_conflicts([updates, stored]):
        rewrite_days = days
    else:
        rewrite_days = target.partitions_of(
            lookup(stored, replace_keys, key_cols, "left_semi")
        )
    is_rewrite_day = target.within(rewrite_days)
    target.update(
        rewrite_days,
        lambda existing: union_with_schema_evolution(
            [
                updates.filter(is_rewrite_day),
                lookup(existing, replace_keys, key_cols, "left_anti"),
            ]
        ),
    )
    if rewrite_days != days:
        target.append(updates.filter(~is_rewrite_day), grouped=len(days) == 1)


class SnapshotStore:
    """The daily tables, raw archive and quarantine under one root path. All writes are idempotent."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.archive = PartitionedJsonTable(spark, f"{root}/raw", ARCHIVE_SCHEMA)
        self.quarantine = PartitionedJsonTable(
            spark, f"{root}/quarantine", QUARANTINE_SCHEMA
        )
        self._handled = PartitionedParquetTable(
            spark, f"{root}/handled", PROCESSED_SCHEMA, "month"
        )

    def folders(self, table_name: str) -> EvolvingSnapshotTable:
        """Return the date-partitioned table named `table_name`."""
        return EvolvingSnapshotTable(self.spark, f"{self.root}/{table_name}")

    def read_tables(self) -> dict[str, DataFrame]:
        """Read the full history of each daily table that has data files, keyed by table name."""
        names = [
            table.name
            for table in DAILY_TABLES
            if self.folders(table.name).stored_partitions()
        ]
        return dict(
            zip(
                names,
                run_concurrently(
                    self.spark, (self.folders(name).read for name in names)
                ),
            )
        )

    def stamps(self, tables: Iterable[DailyTable] = DAILY_TABLES) -> DataFrame:
        """Return the `table_name`, `snapshot_date` and `snapshot_ts` of every stored row."""

        def read_timestamps(name: str) -> DataFrame:
            stored = PartitionedParquetTable(
                self.spark, f"{self.root}/{name}", SNAPSHOT_TIME_FIELDS
            ).read()
            return stored.selectExpr(f"'{name}' AS table_name", "*")

        return union_all(
            run_concurrently(
                self.spark, (partial(read_timestamps, table.name) for table in tables)
            )
        )

    def row_counts(self, tables: Iterable[DailyTable] = DAILY_TABLES) -> DataFrame:
        """Count stored rows as `n_rows` per `table_name` and `snapshot_date`, without reading any data columns."""
        return (
            self.stamps(tables)
            .groupBy("table_name", "snapshot_date")
            .agg(F.expr("count(*) AS n_rows"))
        )

    @contextmanager
    def unhandled(self, payloads: DataFrame) -> Iterator[DataFrame | None]:
        """Yield the unprocessed `payloads` inside an `in_portions` context, or None if there are none.

        They are identified by key alone. Payload size for the affected days is measured before joining to those
        keys, so the join runs only once, with parallelism sized to the data.
        """
        self._handled.recover()
        if not self._handled.stored_partitions():
            with in_portions(payloads) as partitioned:
                yield partitioned
            return
        keys = payloads.selectExpr(
            *CAPTURE_KEY, f"{to_utc_date('snapshot_ts')} AS snapshot_date", MONTH_EXPR
        )
        with limit_task_size(self.spark), size_shuffles_for(
            self.spark, [keys, self._handled.read()]
        ):
            new_keys, days = checkpoint_and_aggregate(
                self._handled.unseen(keys, CAPTURE_KEY).distinct(),
                "collect_set(string(snapshot_date))",
            )
        if not days:
            yield None
            return
        with in_portions(filter_by_days(payloads, days)) as partitioned:
            yield lookup(
                partitioned, new_keys.select(*CAPTURE_KEY), CAPTURE_KEY, "left_semi"
            )

    def mark_handled(self, checked: DataFrame, runs: DataFrame) -> None:
        """Mark the `checked` responses as processed, except for picks whose run is not yet in `runs`."""
        keys = checked.selectExpr(*CAPTURE_KEY, "snapshot_date", MONTH_EXPR)
        keys_with_runs = lookup(
            keys, runs.selectExpr("*", "true AS run_is_known"), RUN_KEY
        )
        self._handled.append(
            keys_with_runs.filter("feed != 'picks' OR run_is_known").drop(
                "run_is_known"
            )
        )

    def handled_runs(self) -> DataFrame:
        """Return the `get_bootstrap_runs` rows of processed responses, for joining to late-arriving picks."""
        return (
            self._handled.read().filter("feed = 'bootstrap'").select(*RUN_KEY, "event")
        )

    def merge(self, table: DailyTable, captures: DataFrame) -> None:
        """Upsert the daily `captures`, replacing only the rows for the same league or entry and day.

        The commit log is updated after the rows are written. Captures no newer than a committed one are skipped, so
        a restart only does the remaining work and late data never overwrites a newer capture, even an empty one.
        """
        self._merge(
            table, captures, skipped_if="held_ts >= snapshot_ts", receipted_if="true"
        )

    def redo(self, table: DailyTable, captures: DataFrame) -> None:
        """Like `merge`, but also rewrite committed captures. An unusable one is only written if none is committed."""
        self._merge(
            table,
            captures,
            skipped_if="held_ts > snapshot_ts OR NOT usable",
            receipted_if="usable",
        )

    def backfill(self, table: DailyTable, df: DataFrame) -> None:
        """Upsert rows that have no source capture, replacing the stored rows for the same league or entry and day.

        Matching commit log entries and processed keys are deleted first, so a redelivered capture is reapplied.
        """
        target = self.folders(table.name)
        replace_keys, days = checkpoint_and_aggregate(
            df.select(*(name for name in table.scope if name in df.columns)).distinct(),
            "sort_array(collect_set(string(snapshot_date)))",
        )
        for state_table in (self._handled, self._receipts(table)):
            state_table.recover()
            months = _distinct_months(days).intersection(
                state_table.stored_partitions()
            )
            state_table.update(
                months,
                lambda existing: lookup(
                    existing, replace_keys, replace_keys.columns, "left_anti"
                ),
            )
        updates = (
            df
            if "league_id" in df.columns
            else df.selectExpr("bigint(NULL) AS league_id", "*")
        )
        _replace_rows(target, updates, replace_keys, days)

    def _receipts(self, table: DailyTable) -> PartitionedParquetTable:
        return PartitionedParquetTable(
            self.spark, f"{self.root}/receipts/{table.name}", RECEIPT_SCHEMA, "month"
        )

    def _merge(
        self, table: DailyTable, captures: DataFrame, skipped_if: str, receipted_if: str
    ) -> None:
        target = self.folders(table.name)
        commit_log = self._receipts(table)
        commit_log.recover()
        days = target.partitions_of(captures)
        if days and commit_log.stored_partitions():
            committed = commit_log.read(_distinct_months(days)).filter(
                f"snapshot_date BETWEEN '{days[0]}' AND '{days[-1]}'"
            )
            committed = committed.selectExpr(*CAPTURE_SCOPE, "snapshot_ts AS held_ts")
            captures = lookup(
                captures, committed, CAPTURE_SCOPE, "left_anti", where=skipped_if
            )
            days = target.partitions_of(captures)
        if days:
            # Backfilled rows with a null league_id are replaced by a capture from any league.
            replace_keys = captures.select(*table.scope).withColumn(
                "league_id", F.expr("explode(array(league_id, NULL))")
            )
            _replace_rows(
                target, table.rows(captures.drop("usable")), replace_keys, days
            )
            commit_log.append(
                captures.filter(receipted_if).selectExpr(
                    *CAPTURE_SCOPE, "snapshot_ts", MONTH_EXPR
                )
            )

    def archive_bootstraps(self, checked: DataFrame) -> None:
        """Archive the latest bootstrap response that is valid JSON per league and day, regardless of its content."""
        valid = checked.filter("feed = 'bootstrap' AND document IS NOT NULL")
        with cached(
            deduplicate_captures(
                valid.select(*LEAGUE_SCOPE, "snapshot_ts", "payload"), LEAGUE_SCOPE
            )
        ) as incoming:
            self.archive.recover()
            days = self.archive.partitions_of(self.archive.unseen(incoming, RUN_KEY))
            updates = incoming.filter(self.archive.within(days))
            self.archive.update(
                days,
                lambda existing: deduplicate_captures(
                    updates.unionByName(existing), LEAGUE_SCOPE
                ),
            )

    def set_aside(self, checked: DataFrame) -> None:
        """Quarantine each malformed or incomplete response once, with its status as the `reason`."""
        invalid = checked.filter("status IN ('malformed', 'incomplete')")
        quarantine_rows = invalid.selectExpr(
            *CAPTURE_KEY, "payload", "status AS reason", "snapshot_date"
        )
        self.quarantine.append(
            self.quarantine.unseen(quarantine_rows, CAPTURE_KEY).distinct()
        )
