"""Transfer tables maintained incrementally from a stream of snapshots, each repeating the full transfer history."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchledger.functions.market import tenths_to_millions
from pitchledger.functions.parsing import SECONDS_PER_DAY, parse_timestamp, time_bucket
from pitchledger.operators.joins import lookup
from pitchledger.operators.trends import TimeSeriesWindow
from pitchledger.runtime import checkpoint_and_aggregate
from pitchledger.sources.folders import PartitionedParquetTable
from pitchledger.sources.keyed import MergeOnReadTable
from pitchledger.streaming.live_table import LiveTable, bucket_expr

SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY
WINDOW_DURATION = "24 hours"
SLIDE_DURATION = "6 hours"
SESSION_GAP_SECONDS = 30 * 60

LEDGER_KEY = ("entry_id", "event", "element_in", "element_out", "time")
LEDGER_SCHEMA = (
    "entry_id string, event bigint, element_in bigint, element_out bigint, time string, first_seen date,"
    " last_seen date, price_in double, price_out double"
)
TRANSFER_KEY = ("entry_id", "element_in", "element_out", "transferred_at")
TRANSFER_SCHEMA = (
    "entry_id string, element_in bigint, element_out bigint, transferred_at timestamp"
)
WINDOW_SCHEMA = "window_start timestamp, player_id bigint, n_in bigint, n_out bigint, net bigint, week bigint"
SESSION_SCHEMA = (
    "entry_id string,"
    " sessions array<struct<session_start: timestamp, session_end: timestamp, n_transfers: bigint, n_bought: bigint>>"
)


def merge_sightings(sightings: DataFrame) -> DataFrame:
    """Deduplicate to one row per transfer, with its first and last seen dates and the max prices on the last date."""
    return sightings.groupBy(*LEDGER_KEY).agg(
        F.expr("min(first_seen) AS first_seen"),
        F.expr("max(last_seen) AS last_seen"),
        *(
            F.expr(f"max(struct(last_seen, {price_col})).{price_col} AS {price_col}")
            for price_col in ("price_in", "price_out")
        ),
    )


def count_transfers_by_window(transfers_df: DataFrame) -> DataFrame:
    """Count transfers in and out per player and sliding window."""
    return (
        transfers_df.selectExpr(
            "transferred_at",
            "stack(2, element_in, true, element_out, false) AS (player_id, bought)",
        )
        .filter("player_id IS NOT NULL")
        .groupBy(
            F.window("transferred_at", WINDOW_DURATION, SLIDE_DURATION)["start"].alias(
                "window_start"
            ),
            "player_id",
        )
        .agg(
            F.expr("count_if(bought) AS n_in"), F.expr("count_if(NOT bought) AS n_out")
        )
        .selectExpr("*", "n_in - n_out AS net")
    )


def sessionize(
    transfers_df: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Group each entry's transfers into sessions that end after more than `gap_seconds` of inactivity.

    Transfers in the same time bucket of that length always share a session, so gaps are only checked between buckets.
    This bounds each entry's window partition by the number of time buckets, regardless of its transfer count.
    """
    bucketed_df = transfers_df.selectExpr(
        "*", f"{time_bucket('transferred_at', gap_seconds)} AS slot"
    )
    slot_window = TimeSeriesWindow("entry_id", "slot")
    within_gap = f"unix_micros(first_at) - unix_micros({slot_window.previous('last_at')}) <= {gap_seconds * 1_000_000}"
    session_starts_df = (
        bucketed_df.groupBy("entry_id", "slot")
        .agg(
            F.expr("min(transferred_at) AS first_at"),
            F.expr("max(transferred_at) AS last_at"),
        )
        .withColumn("opens", F.expr(f"if({within_gap}, NULL, first_at)"))
        .selectExpr(
            "entry_id", "slot", f"{slot_window.so_far('max(opens)')} AS session_start"
        )
    )
    return (
        lookup(bucketed_df, session_starts_df, ["entry_id", "slot"])
        .groupBy("entry_id", "session_start")
        .agg(
            F.expr("max(transferred_at) AS session_end"),
            F.expr("count(*) AS n_transfers"),
            F.expr("count(DISTINCT element_in) AS n_bought"),
        )
    )


class LiveLedger(LiveTable):
    """Deduplicated history of all transfers, with first and last seen dates and corrected prices."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._ledger = MergeOnReadTable(
            spark, f"{path}/ledger", LEDGER_SCHEMA, LEDGER_KEY
        )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return source_df.selectExpr(
            *LEDGER_KEY,
            "snapshot_date AS first_seen",
            "snapshot_date AS last_seen",
            f"{tenths_to_millions('element_in_cost')} AS price_in",
            f"{tenths_to_millions('element_out_cost')} AS price_out",
        )

    def absorb(self, batch_df: DataFrame) -> None:
        self._ledger.upsert(merge_sightings(batch_df), combine=merge_sightings)

    def read(self) -> DataFrame:
        return self._ledger.read()


class _TransferSummary(LiveTable):
    """Base class for aggregates over distinct transfers, recomputed only where a batch adds new transfers."""

    def __init__(
        self, spark: SparkSession, path: str, partition_col: str, partition_expr: str
    ) -> None:
        super().__init__(spark, path)
        self._partition_of = partition_expr
        self._seen = PartitionedParquetTable(
            spark,
            f"{path}/transfers",
            f"{TRANSFER_SCHEMA}, {partition_col} bigint",
            partition_col,
        )

    @abstractmethod
    def _revise(self, new_df: DataFrame, partitions: list[int]) -> None:
        """Recompute the aggregates affected by `new_df`, using both new and previously seen transfers."""

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return source_df.select("entry_id", "element_in", "element_out", "time")

    def absorb(self, batch_df: DataFrame) -> None:
        transfers_df = (
            batch_df.selectExpr(
                "* EXCEPT (time)", f"{parse_timestamp('time')} AS transferred_at"
            )
            .distinct()
            .filter("transferred_at IS NOT NULL")
            .selectExpr("*", self._partition_of)
        )
        new_df, partitions = checkpoint_and_aggregate(
            self._seen.unseen(transfers_df, TRANSFER_KEY),
            f"collect_set({self._seen.partition})",
        )
        if partitions:
            # Update the summary before marking transfers as seen, so a failure between the writes loses no data.
            self._revise(new_df, partitions)
            self._seen.append(new_df)


class LiveTransferWindows(_TransferSummary):
    """Transfer counts per player over sliding 24-hour windows, partitioned by the week of the window start."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        week_expr = f"{time_bucket('transferred_at', SECONDS_PER_WEEK)} AS week"
        super().__init__(spark, path, "week", week_expr)
        self._summary = PartitionedParquetTable(
            spark, f"{path}/summary", WINDOW_SCHEMA, "week"
        )

    def read(self) -> DataFrame:
        return self._summary.read().drop("week")

    def _revise(self, new_df: DataFrame, partitions: list[int]) -> None:
        # A window that starts late in one week extends into the next.
        affected_weeks = {week - offset for week in partitions for offset in (0, 1)}
        transfers_df = new_df.unionByName(
            self._seen.read(
                {str(week + offset) for week in affected_weeks for offset in (0, 1)}
            )
        )
        counts_df = count_transfers_by_window(transfers_df).withColumn(
            "week", F.expr(time_bucket("window_start", SECONDS_PER_WEEK))
        )
        week_partitions = set(map(str, affected_weeks))
        self._summary.update(
            week_partitions,
            lambda _: counts_df.filter(self._summary.within(week_partitions)),
        )


class LiveTransferSessions(_TransferSummary):
    """Transfer sessions per entry. A late-arriving transfer can merge two sessions."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, "bucket", bucket_expr("entry_id"))
        self._summary = MergeOnReadTable(
            spark, f"{path}/summary", SESSION_SCHEMA, ["entry_id"]
        )

    def read(self) -> DataFrame:
        return self._summary.read().selectExpr("entry_id", "inline(sessions)")

    def _revise(self, new_df: DataFrame, partitions: list[int]) -> None:
        buckets = set(map(str, partitions))
        affected_entries_df = new_df.select("entry_id").distinct()
        transfers_df = new_df.unionByName(
            lookup(
                self._seen.read(buckets), affected_entries_df, "entry_id", "left_semi"
            )
        )
        sessions_agg = F.expr(
            "sort_array(collect_list((session_start, session_end, n_transfers, n_bought))) AS sessions"
        )
        self._summary.upsert(
            sessionize(transfers_df).groupBy("entry_id").agg(sessions_agg)
        )
