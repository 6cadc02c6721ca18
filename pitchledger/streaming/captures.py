"""Streaming ingestion of feed responses."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchledger.functions.parsing import to_utc_date
from pitchledger.ingest.captures import (
    RUN_KEY,
    check_payloads,
    in_portions,
    parse_payloads,
    get_run_gameweeks,
)
from pitchledger.ingest.jobs import write_tables
from pitchledger.ingest.store import SnapshotStore
from pitchledger.ingest.tables import PICKS, PLAYERS
from pitchledger.operators.joins import lookup
from pitchledger.runtime import cached, run_concurrently, spread
from pitchledger.sources.folders import PartitionedParquetTable, EvolvingSnapshotTable
from pitchledger.sources.tables import SNAPSHOT_TIME_FIELDS
from pitchledger.streaming.live_table import LiveTable

LINEUP_KEY = (*RUN_KEY, "entry_id")
LINEUP_METADATA_FIELDS = f"league_id bigint, entry_id string, {SNAPSHOT_TIME_FIELDS}"
LINEUP_PAYLOAD_SQL = "if(feed = 'picks', payload, NULL)"


class LivePlayers(LiveTable):
    """The daily player table in the snapshot store at `path`, updated from a stream of responses."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.store = SnapshotStore(spark, path)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter("feed = 'bootstrap'")

    def absorb(self, batch_df: DataFrame) -> None:
        with (
            in_portions(spread(batch_df)) as chunked_df,
            cached(check_payloads(chunked_df)) as checked_df,
        ):
            write_tasks = (
                partial(write_tables, checked_df, self.store, [PLAYERS]),
                partial(self.store.set_aside, checked_df),
            )
            run_concurrently(self.spark, write_tasks)

    def read(self) -> DataFrame:
        return self.store.folders(PLAYERS.name).read()


class LivePicks(LiveTable):
    """An append-only table that stores each captured lineup once, with the gameweek of its run.

    The gameweek comes from the run's bootstrap response. Lineups that arrive before it are buffered with no timeout.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._runs = PartitionedParquetTable(
            spark,
            f"{path}/runs",
            f"league_id bigint, event bigint, {SNAPSHOT_TIME_FIELDS}",
        )
        self._waiting = PartitionedParquetTable(
            spark, f"{path}/waiting", f"{LINEUP_METADATA_FIELDS}, payload string"
        )
        self._picks = EvolvingSnapshotTable(
            spark, f"{path}/picks", LINEUP_METADATA_FIELDS
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter("feed IN ('bootstrap', 'picks')")

    def absorb(self, batch_df: DataFrame) -> None:
        self._waiting.recover()
        with (
            in_portions(spread(batch_df)) as chunked_df,
            cached(
                check_payloads(chunked_df)
                .filter("usable")
                .withColumn("payload", F.expr(LINEUP_PAYLOAD_SQL))
            ) as valid_df,
        ):
            snapshot_dates = self._picks.partitions_of(valid_df)
            runs_df = self._record_runs(valid_df, snapshot_dates)
            incoming_df = valid_df.filter("feed = 'picks'").select(
                *LINEUP_KEY, "snapshot_date", "payload"
            )
            lineups_df = incoming_df.unionByName(self._waiting.read(snapshot_dates))
            self._append_once(lookup(lineups_df, runs_df, RUN_KEY, "inner"))
            self._waiting.update(
                snapshot_dates,
                lambda _: lookup(lineups_df, runs_df, RUN_KEY, "left_anti").distinct(),
            )

    def read(self) -> DataFrame:
        return self._picks.read()

    def _record_runs(self, valid_df: DataFrame, snapshot_dates: list[str]) -> DataFrame:
        """Store the gameweek of each new run and return all stored runs for `snapshot_dates`."""
        incoming_df = get_run_gameweeks(valid_df).withColumn(
            "snapshot_date", F.expr(to_utc_date("snapshot_ts"))
        )
        self._runs.append(self._runs.unseen(incoming_df, RUN_KEY))
        return self._runs.read(snapshot_dates).drop("snapshot_date")

    def _append_once(self, lineups_df: DataFrame) -> None:
        """Append the lineups not stored yet. A lineup's picks go into one file, so it is never partially written."""
        new_lineups_df = (
            self._picks.unseen(lineups_df, LINEUP_KEY).drop("snapshot_date").distinct()
        )
        self._picks.append(PICKS.rows(parse_payloads(new_lineups_df).drop("payload")))
