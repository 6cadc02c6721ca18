"""Trends over daily time series. Each series has one row per day, which bounds the window partition size."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

OWNERSHIP_LAGS = (1, 3, 7)


@dataclass(frozen=True)
class TimeSeriesWindow:
    """Builds SQL window expressions partitioned by `key` and ordered by `day`."""

    key: str
    day: str = "snapshot_date"

    def _over(self, function: str, frame: str = "") -> str:
        return f"{function} OVER (PARTITION BY {self.key} ORDER BY {self.day} {frame})"

    def previous(self, value: str, offset: int = 1) -> str:
        """Return `value` lagged by `offset` snapshots. Nulls are not skipped."""
        return self._over(f"lag({value}, {offset})")

    def following(self, value: str) -> str:
        """Return `value` from the next snapshot."""
        return self._over(f"lead({value})")

    def so_far(self, aggregate: str) -> str:
        """Return the running `aggregate` up to and including the current snapshot."""
        return self._over(aggregate, "ROWS UNBOUNDED PRECEDING")

    def change(self, value: str, offset: int = 1) -> str:
        """Return the change over `offset` snapshots. Missing snapshots lengthen the period covered."""
        return f"({value} - {self.previous(value, offset)})"

    def change_since_first(self, value: str) -> str:
        """Return the change since the first snapshot, or null for every row if the first value is null."""
        return f"({value} - {self.so_far(f'first({value})')})"

    def calendar_change(self, value: str, days: int) -> str:
        """Return the change over exactly `days` calendar days, or null if the earlier date has no snapshot."""
        range_spec = f"ORDER BY unix_date({self.day}) RANGE BETWEEN {days} PRECEDING AND {days} PRECEDING"
        return f"({value} - max({value}) OVER (PARTITION BY {self.key} {range_spec}))"


PLAYER_WINDOW = TimeSeriesWindow("player_id")


def trend_columns(window: TimeSeriesWindow = PLAYER_WINDOW) -> dict[str, str]:
    """Return the ownership and price trend expressions by column name. They share one shuffle and one sort."""
    return {
        "ownership_pct_prev": window.previous("ownership_pct"),
        **{
            f"ownership_chg_{lag}d": window.change("ownership_pct", lag)
            for lag in OWNERSHIP_LAGS
        },
        "price_chg_1d": window.change("price_m"),
        "price_chg_since_start": window.change_since_first("price_m"),
    }


def add_trends(
    daily_df: DataFrame, window: TimeSeriesWindow = PLAYER_WINDOW
) -> DataFrame:
    """Append the trend columns. Expects `ownership_pct` and `price_m`, with one row per key per day."""
    return daily_df.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in trend_columns(window).items())
    )
