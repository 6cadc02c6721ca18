"""Season-partitioned tables. The feeds have no season field, but the game reassigns player ids every season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchledger.entities import gameweek_days, player_days, map_days_to_seasons
from pitchledger.operators.joins import lookup
from pitchledger.operators.trends import TimeSeriesWindow, add_trends
from pitchledger.plans.player_dimension import (
    TRACKED_ATTRIBUTES,
    VERSION_SCHEMA,
    collapse_versions,
    assign_versions,
)
from pitchledger.plans.trend_table import MEASURES, VALUES
from pitchledger.runtime import checkpoint
from pitchledger.sources.folders import PartitionedParquetTable

PLAYER_KEY = ("season", "player_id")
TREND_SCHEMA = (
    f"player_id bigint, snapshot_date date, gameweek bigint, {', '.join(f'{name} double' for name in VALUES)},"
    " version bigint, season bigint"
)


class SeasonTables:
    """The trend table and versioned player dimension under `path`, both partitioned by season."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.trends = PartitionedParquetTable(
            spark, f"{path}/trends", TREND_SCHEMA, "season"
        )
        self.versions = PartitionedParquetTable(
            spark, f"{path}/versions", f"{VERSION_SCHEMA}, season bigint", "season"
        )

    def load(self, players: DataFrame, gameweeks: DataFrame) -> None:
        """Overwrite only the season partitions present in `players`. Each season is computed independently."""
        calendar = checkpoint(
            map_days_to_seasons(players, gameweeks).join(
                gameweek_days(gameweeks), "snapshot_date", "left"
            )
        )
        daily_df = lookup(
            player_days(players, *MEASURES, *TRACKED_ATTRIBUTES),
            calendar,
            "snapshot_date",
        )
        daily_df = checkpoint(
            assign_versions(
                add_trends(daily_df, TimeSeriesWindow(", ".join(PLAYER_KEY))),
                PLAYER_KEY,
            )
        )
        self.trends.overwrite(daily_df.drop(*TRACKED_ATTRIBUTES))
        self.versions.overwrite(collapse_versions(daily_df, PLAYER_KEY))

    def read(self) -> DataFrame:
        """Return each daily player row with its season, trends and the validity interval of its dimension version."""
        intervals = self.versions.read().select(
            *PLAYER_KEY, "version", "valid_from", "valid_to"
        )
        return lookup(
            self.trends.read(), intervals, [*PLAYER_KEY, "version"]
        ).selectExpr("season", "* EXCEPT (season)")
