"""SQL expressions for prices, value for money and transfer pressure."""

from __future__ import annotations

# Feeds report money in tenths of a million; one percentage point of ownership represents 100,000 managers.
TENTHS_PER_MILLION = 10
OWNERS_PER_PERCENTAGE_POINT = 100_000
# Minimum playing time (two full matches) for per-90 and value-for-money metrics to be meaningful.
REGULAR_PLAYER_MIN_MINUTES = 180
# Round changes to this precision before comparing, so floating-point error does not break ties.
COMPARISON_DECIMALS = 6


def tenths_to_millions(tenths: str) -> str:
    """Convert a monetary amount from tenths of a million to millions."""
    return f"({tenths}) / {TENTHS_PER_MILLION}"


def net_transfers(
    transfers_in: str = "transfers_in_event", transfers_out: str = "transfers_out_event"
) -> str:
    """Compute transfers in minus transfers out; null if either count is null."""
    return f"({transfers_in} - {transfers_out})"


def points_per_million(points: str, price_m: str) -> str:
    """Compute points per million; null unless both inputs are positive, as the ratio is otherwise not meaningful."""
    return f"if({points} > 0 AND {price_m} > 0, try_divide({points}, {price_m}), NULL)"


def transfer_pressure(
    net_count: str,
    ownership_pct: str,
    owners_per_percent: int = OWNERS_PER_PERCENTAGE_POINT,
) -> str:
    """Compute net transfers per owner, a leading indicator of price changes; null for unowned players."""
    return f"if({ownership_pct} > 0, try_divide({net_count}, {ownership_pct} * {owners_per_percent}), NULL)"
