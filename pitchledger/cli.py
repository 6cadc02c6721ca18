"""Command-line interface. Run `python -m pitchledger <command>`, or pass `__main__.py` to `spark-submit`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pitchledger.entities import get_roster_join_key
from pitchledger.ingest.jobs import backfill_store, capture_snapshots, replay_archive
from pitchledger.ingest.store import SnapshotStore
from pitchledger.plans.refresh import daily_refresh
from pitchledger.plans.warehouse import rebuild_warehouse
from pitchledger.registry import all_queries
from pitchledger.session import build_session
from pitchledger.sources.catalog import Namespace
from pitchledger.sources.landing import read_landed, read_response_files
from pitchledger.sources.tables import (
    SCHEMAS,
    read_existing_tables,
    read_table,
    stream_table,
)
from pitchledger.streaming.captures import LivePicks, LivePlayers
from pitchledger.streaming.players import LivePlayerState, LiveRosterAlerts, LiveTrends
from pitchledger.streaming.transfers import (
    LiveLedger,
    LiveTransferWindows,
    LiveTransferSessions,
)

MAX_DISPLAY_ROWS = 40

PAYLOAD_READERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "parquet": lambda spark, path: spark.read.schema(SCHEMAS["feed_payloads"]).parquet(
        path
    ),
    "landed": read_landed,
    "responses": read_response_files,
}
LIVE_TABLES = {
    "players": (LivePlayers, "feed_payloads", ()),
    "picks": (LivePicks, "feed_payloads", ()),
    "player-state": (LivePlayerState, "player_snapshots", ()),
    "trends": (LiveTrends, "player_snapshots", ()),
    "roster-alerts": (LiveRosterAlerts, "player_snapshots", ("roster",)),
    "ledger": (LiveLedger, "transfer_snapshots", ()),
    "transfer-periods": (LiveTransferWindows, "transfer_snapshots", ()),
    "transfer-sessions": (LiveTransferSessions, "transfer_snapshots", ()),
}
ARGUMENTS = {
    "--payloads": {"required": True, "help": "path of the landed responses"},
    "--format": {
        "choices": PAYLOAD_READERS,
        "default": "parquet",
        "help": "how the responses are stored",
    },
    "--root": {"required": True, "help": "root folder of the snapshot store"},
    "--target": {"required": True, "help": "root folder of the store to write"},
    "--day": {
        "action": "append",
        "dest": "days",
        "help": "only this UTC day; may be repeated",
    },
    "--roster": {
        "required": True,
        "help": "CSV file with a header, or Parquet, of role and web_name or player_id",
    },
    "--namespace": {"required": True, "help": "schema or catalog.schema to build in"},
    "--location": {
        "help": "folder for the namespace's tables; by default the catalog chooses"
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the day on which to check freshness; by default today",
    },
    "--data": {"required": True, "help": "folder of input tables"},
    "--every": {
        "help": "keep running at this interval, such as '5 minutes'; by default catch up and stop"
    },
    "--output": {
        "help": "new folder for the whole result as Parquet; by default the first rows are shown"
    },
    "table": {"choices": LIVE_TABLES},
    "name": {
        "choices": all_queries(),
        "metavar": "name",
        "help": "a name that the list command shows",
    },
}


def _read_payloads(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return PAYLOAD_READERS[args.format](spark, args.payloads)


def _roster(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    roster = spark.read.load(
        args.roster, "csv" if args.roster.endswith(".csv") else "parquet", header=True
    )
    join_key_expr = (
        "bigint(player_id) AS player_id"
        if get_roster_join_key(roster) == "player_id"
        else "web_name"
    )
    return roster.selectExpr(join_key_expr, "role")


def _get_row_counts(store: SnapshotStore) -> DataFrame:
    return store.row_counts().orderBy(
        "snapshot_date", "table_name", ascending=[False, True]
    )


def _capture(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest landed responses into the raw archive and the daily tables."""
    return _get_row_counts(
        capture_snapshots(_read_payloads(spark, args), args.root, days=args.days)
    )


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the bronze and silver tables and the gold views from the daily tables."""
    store = SnapshotStore(spark, args.root)
    namespace = Namespace(spark, args.namespace, args.location)
    return rebuild_warehouse(
        store, _roster(spark, args), namespace, args.as_of
    ).objects()


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the full daily pipeline: capture, then rebuild."""
    roster = _roster(spark, args)
    namespace = Namespace(spark, args.namespace, args.location)
    return daily_refresh(
        _read_payloads(spark, args), roster, args.root, namespace, args.as_of, args.days
    ).objects()


def _backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Backfill a store from historical snapshot tables."""
    store = SnapshotStore(spark, args.root)
    backfill_store(read_existing_tables(spark, args.data, *SCHEMAS), store)
    return _get_row_counts(store)


def _replay(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild players, clubs and gameweeks from the raw archive."""
    target = SnapshotStore(spark, args.target)
    replay_archive(SnapshotStore(spark, args.root), target, days=args.days)
    return _get_row_counts(target)


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally update a table as new source files arrive."""
    table_class, source, static_tables = LIVE_TABLES[args.table]
    table = table_class(
        spark,
        args.target,
        *(read_table(spark, args.data, name) for name in static_tables),
    )
    table.follow(stream_table(spark, args.data, source), args.every).awaitTermination()
    return table.read()


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a registered query against a directory of input tables."""
    return all_queries()[args.name](spark, args.data)


WAREHOUSE_ARGUMENTS = ("--root", "--roster", "--namespace", "--location", "--as-of")
COMMANDS = {
    "capture": (_capture, ("--payloads", "--format", "--day", "--root")),
    "rebuild": (_rebuild, WAREHOUSE_ARGUMENTS),
    "refresh": (_refresh, ("--payloads", "--format", "--day", *WAREHOUSE_ARGUMENTS)),
    "backfill": (_backfill, ("--data", "--root")),
    "replay": (_replay, ("--root", "--target", "--day")),
    "stream": (_stream, ("table", "--data", "--target", "--every")),
    "query": (_query, ("name", "--data")),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pitchledger")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Show the ready-made queries.")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in (*arguments, "--output"):
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and display its result or write it to Parquet."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:32}{inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("pitchledger").setLevel(logging.INFO)
    result = args.run(SparkSession.getActiveSession() or build_session(), args)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=40)
