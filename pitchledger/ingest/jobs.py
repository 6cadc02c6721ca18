"""Jobs for snapshot capture, backfill, payload validation and archive replay."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.functions.documents import array_length
from pitchledger.ingest.backfill import build_daily_tables
from pitchledger.ingest.captures import (
    CAPTURE_SCOPE,
    get_bootstrap_runs,
    check_payloads,
    get_daily_captures,
    in_portions,
    filter_by_days,
    parse_payloads,
)
from pitchledger.ingest.store import SnapshotStore
from pitchledger.ingest.tables import (
    DAILY_TABLES,
    GAMEWEEKS,
    PLAYERS,
    TEAMS,
    DailyTable,
)
from pitchledger.operators.nested import flatten_structs
from pitchledger.runtime import cached, checkpoint, run_concurrently


def write_tables(
    checked: DataFrame,
    store: SnapshotStore,
    tables: Sequence[DailyTable],
    runs: DataFrame | None = None,
) -> None:
    """Merge validated payloads into `tables`. Each feed is deduplicated once and cached for all of its tables."""

    def write_feed(feed: str) -> None:
        with cached(get_daily_captures(checked, feed, runs)) as captures:
            merge_tasks = (
                partial(store.merge, table, captures)
                for table in tables
                if table.feed == feed
            )
            run_concurrently(store.spark, merge_tasks)

    run_concurrently(
        store.spark,
        (
            partial(write_feed, feed)
            for feed in dict.fromkeys(table.feed for table in tables)
        ),
    )


def ingest_table(payloads: DataFrame, store: SnapshotStore, table: DailyTable) -> None:
    """Merge landed payloads from its feed into a single `table`, without archiving or quarantining."""
    # Picks get their gameweek from the bootstrap response of the same run.
    feeds = ["picks", "bootstrap"] if table.feed == "picks" else [table.feed]
    with in_portions(payloads.filter(F.col("feed").isin(feeds))) as partitioned:
        write_tables(check_payloads(partitioned), store, [table])


def _store_responses(
    new_payloads: DataFrame, store: SnapshotStore, tables: Sequence[DailyTable]
) -> None:
    retained_payload = F.expr(
        "if(feed = 'bootstrap' OR status = 'malformed', payload, NULL)"
    )
    with cached(
        check_payloads(new_payloads).withColumn("payload", retained_payload)
    ) as checked:
        runs = get_bootstrap_runs(checked).unionByName(store.handled_runs()).distinct()
        write_tasks = (
            partial(
                write_tables, checked, store, tables, runs.filter("event IS NOT NULL")
            ),
            partial(store.archive_bootstraps, checked),
            partial(store.set_aside, checked),
        )
        run_concurrently(store.spark, write_tasks)
        unwritten_feeds = [table.feed for table in DAILY_TABLES if table not in tables]
        store.mark_handled(checked.filter(~F.col("feed").isin(unwritten_feeds)), runs)


def capture_snapshots(
    payloads: DataFrame,
    root: str | SnapshotStore,
    tables: Sequence[DailyTable] = DAILY_TABLES,
    days: Collection[date | str] | None = None,
) -> SnapshotStore:
    """Ingest landed payloads for the UTC `days` (default: all) into the raw archive and the daily `tables`.

    Invalid payloads are quarantined without failing the job. Any number of days, leagues and entries may arrive
    in one or more batches, out of order or duplicated; payloads that are already processed are not parsed again.
    The returned store reports the rows written.
    """
    store = (
        SnapshotStore(payloads.sparkSession, root) if isinstance(root, str) else root
    )
    with store.unhandled(
        payloads if days is None else filter_by_days(payloads, days)
    ) as new_payloads:
        if new_payloads is not None:
            _store_responses(new_payloads, store, tables)
    return store


def backfill_store(snapshots: Mapping[str, DataFrame], store: SnapshotStore) -> None:
    """Backfill the daily tables from historical snapshots, replacing only the leagues and entries they contain."""
    daily_dfs = build_daily_tables(snapshots)
    target_tables = (table for table in DAILY_TABLES if table.name in daily_dfs)
    run_concurrently(
        store.spark,
        (
            partial(store.backfill, table, flatten_structs(daily_dfs[table.name]))
            for table in target_tables
        ),
    )


def validate_payloads(payloads: DataFrame, root: str) -> DataFrame:
    """Quarantine invalid payloads, and count captures and records per feed, day and status."""
    with in_portions(payloads) as partitioned, cached(
        check_payloads(partitioned).drop("document")
    ) as checked:
        SnapshotStore(payloads.sparkSession, root).set_aside(checked)
        counts = checked.groupBy("feed", "snapshot_date", "status").agg(
            F.expr("count(*) AS n_captures"), F.expr("sum(n_records) AS n_records")
        )
        return checkpoint(counts)


def archive_payloads(payloads: DataFrame, store: SnapshotStore) -> None:
    """Archive the bootstrap responses in the landed `payloads`, without writing any table."""
    with in_portions(payloads.filter("feed = 'bootstrap'")) as partitioned:
        store.archive_bootstraps(parse_payloads(partitioned))


def read_archive(store: SnapshotStore, days: Sequence[str] | None = None) -> DataFrame:
    """Read and validate the archived bootstrap responses for `days` (default: all)."""
    archived = store.archive.read(days).drop("snapshot_date")
    return check_payloads(
        archived.selectExpr("*", "'bootstrap' AS feed", "string(NULL) AS entry_id")
    )


def replay_archive(
    source: SnapshotStore,
    target: SnapshotStore,
    tables: Sequence[DailyTable] = (PLAYERS, TEAMS, GAMEWEEKS),
    days: Sequence[str] | None = None,
) -> None:
    """Rebuild bootstrap tables in `target` using only the `source` archive, including every archived field.

    `target` may be the live store. A league's rows for a day are only replaced if the archive has records from a
    usable response no older than the stored capture. An incomplete response is only used if no capture is stored.
    """
    with cached(
        read_archive(source, days).select(
            *CAPTURE_SCOPE, "snapshot_ts", "document", "usable"
        )
    ) as captures:

        def rebuild_table(table: DailyTable) -> None:
            target.redo(table, captures.filter(f"{array_length(table.path)} > 0"))

        run_concurrently(
            source.spark, (partial(rebuild_table, table) for table in tables)
        )
