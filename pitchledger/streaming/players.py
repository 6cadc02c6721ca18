"""Player tables updated incrementally from a stream of snapshot rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchledger.entities import player_measure_exprs
from pitchledger.operators.trends import TimeSeriesWindow
from pitchledger.plans.trend_table import TrendTable
from pitchledger.runtime import cached
from pitchledger.sources.folders import PartitionedParquetTable
from pitchledger.sources.keyed import MergeOnReadTable
from pitchledger.streaming.live_table import LiveTable, bucket_expr

STATE_FIELDS = ("last_seen", "web_name", "team", "status", "price_m", "ownership_pct")
STATE_SCHEMA = (
    "player_id bigint, first_seen date, last_seen date, web_name string, team bigint, status string,"
    " price_m double, ownership_pct double"
)
READING_SCHEMA = "player_id bigint, snapshot_date date, field string, web_name string, value string, bucket int"
ALERT_SCHEMA = (
    "player_id bigint,"
    " alerts array<struct<snapshot_date: date, field: string, web_name: string, old_value: string, new_value: string>>"
)


def newest_states(states: DataFrame) -> DataFrame:
    """Return each player's state, with the earliest `first_seen` and all other fields from the latest row."""
    return (
        states.groupBy("player_id")
        .agg(
            F.expr("min(first_seen) AS first_seen"),
            F.expr(f"max_by(struct({', '.join(STATE_FIELDS)}), last_seen) AS newest"),
        )
        .select("player_id", "first_seen", "newest.*")
    )


def detect_value_changes(readings_df: DataFrame) -> DataFrame:
    """Collect each player's `alerts`: daily readings whose `value` differs from the previous one for that `field`."""
    alert_expr = "struct(snapshot_date, field, web_name, old_value, value AS new_value)"
    return (
        readings_df.repartition("player_id")
        .withColumn(
            "old_value", F.expr(TimeSeriesWindow("player_id, field").previous("value"))
        )
        .groupBy("player_id")
        .agg(
            F.expr(
                f"sort_array(collect_list({alert_expr}) FILTER (WHERE old_value != value)) AS alerts"
            )
        )
    )


class LivePlayerState(LiveTable):
    """The latest state of every player seen so far. Older rows never overwrite newer values or fill their nulls."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._states = MergeOnReadTable(
            spark, f"{path}/states", STATE_SCHEMA, ["player_id"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.selectExpr(
            "id AS player_id",
            "snapshot_date AS first_seen",
            "snapshot_date AS last_seen",
            *player_measure_exprs(*STATE_FIELDS[1:]),
        )

    def absorb(self, batch_df: DataFrame) -> None:
        self._states.upsert(newest_states(batch_df), combine=newest_states)

    def read(self) -> DataFrame:
        return self._states.read()


class LiveTrends(LiveTable):
    """Ownership and price trends. Subsequent rows are recomputed when a late snapshot fills a gap."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._trends = TrendTable(spark, f"{path}/trends")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "id", "snapshot_date", "now_cost", "selected_by_percent"
        )

    def absorb(self, batch_df: DataFrame) -> None:
        self._trends.absorb(batch_df)

    def read(self) -> DataFrame:
        return self._trends.read()


class LiveRosterAlerts(LiveTable):
    """Price and availability alerts for players on `roster`. Late rows can add alerts or change their dates or values."""

    def __init__(self, spark: SparkSession, path: str, roster: DataFrame) -> None:
        super().__init__(spark, path)
        self._roster = roster
        self._readings = PartitionedParquetTable(
            spark, f"{path}/readings", READING_SCHEMA, "bucket"
        )
        self._alerts = MergeOnReadTable(
            spark, f"{path}/alerts", ALERT_SCHEMA, ["player_id"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.join(self._roster, "web_name", "left_semi")
            .selectExpr(
                "id AS player_id",
                "snapshot_date",
                "web_name",
                "stack(2, 'now_cost', string(now_cost), 'status', status) AS (field, value)",
                bucket_expr("id"),
            )
            .filter("value IS NOT NULL")
        )

    def absorb(self, batch_df: DataFrame) -> None:
        with cached(batch_df.distinct()) as readings_df:
            self._readings.append(
                self._readings.unseen(
                    readings_df, ["player_id", "snapshot_date", "field"]
                )
            )
            history_df = self._readings.read(self._readings.partitions_of(readings_df))
            affected_df = history_df.join(
                readings_df.select("player_id").distinct(), "player_id", "left_semi"
            )
            self._alerts.upsert(detect_value_changes(affected_df))

    def read(self) -> DataFrame:
        return self._alerts.read().selectExpr("player_id", "inline(alerts)")
