"""The four dashboard views. Catalogs store view definitions as text, so they are built as SQL over table names."""

from __future__ import annotations

from collections.abc import Sequence

from pitchledger.functions.market import REGULAR_PLAYER_MIN_MINUTES, transfer_pressure
from pitchledger.plans.silver import SILVER_PLAYER_COLUMNS

# The columns of each dashboard page, in display order.
MOVER_COLUMNS = (
    "snapshot_date",
    "web_name",
    "team_short",
    "position",
    "price_m",
    "ownership_pct",
    "ownership_chg_1d",
    "ownership_chg_3d",
    "ownership_chg_7d",
    "net_transfers_event",
    "form",
    "xgi_per_90",
    "status",
)
VALUE_COLUMNS = (
    "web_name",
    "team_short",
    "position",
    "price_m",
    "ownership_pct",
    "total_points",
    "points_per_million",
    "xgi_per_90",
    "minutes",
)
TRANSFER_COLUMNS = (
    "gameweek",
    "sold",
    "bought",
    "price_out",
    "price_in",
    "transferred_at",
)


def newest_rows(table: str) -> str:
    """Select the table's latest snapshot. Filtering on the partition column prunes older partitions."""
    return f"(SELECT * FROM {table} WHERE snapshot_date = (SELECT max(snapshot_date) FROM {table}))"


def having_played(players: str, minutes: int) -> str:
    """Select players with at least `minutes` of playing time. Rows with null minutes are excluded."""
    return f"(SELECT * FROM {players} WHERE minutes >= {minutes})"


def off_roster(players: str, roster: str, match_on: str = "web_name") -> str:
    """Select players with no matching roster row (anti join)."""
    roster_subquery = (
        f"SELECT 1 FROM {roster} AS owned WHERE owned.{match_on} = player.{match_on}"
    )
    return f"(SELECT * FROM {players} AS player WHERE NOT EXISTS ({roster_subquery}))"


def on_roster(players: str, roster: str, match_on: str = "web_name") -> str:
    """Join players to the roster to add `role`. Players sharing a name all match; misspelled names are dropped."""
    join_clause = f"{roster} AS owned ON owned.{match_on} = player.{match_on}"
    return f"(SELECT role, player.* FROM {players} AS player JOIN {join_clause})"


def known_names(players: str) -> str:
    """Select the distinct names recorded for each player id."""
    return f"(SELECT id AS player_id, web_name FROM {players} GROUP BY ALL)"


def with_player_names(transfers: str, players: str) -> str:
    """Add the `sold` and `bought` player names, with one row per transfer and combination of known names."""
    return f"""(
        SELECT transfer.*, sold, bought FROM {transfers} AS transfer
        LEFT JOIN {known_names(players)} AS leaving (id, sold) ON leaving.id = player_out_id
        LEFT JOIN {known_names(players)} AS joining (id, bought) ON joining.id = player_in_id)"""


def newest_gameweek_first(transfers: str, columns: Sequence[str]) -> str:
    """Sort transfers by descending gameweek. The secondary sort keys split a skewed gameweek across tasks."""
    select_list = ", ".join(columns)
    return f"SELECT {select_list} FROM {transfers} ORDER BY gameweek DESC NULLS LAST, transferred_at DESC, hash({select_list})"


def movers(players: str, roster: str, match_on: str = "web_name") -> str:
    """Select the latest trends and transfer pressure for players who have played and are not on the roster."""
    pressure_expr = transfer_pressure("net_transfers_event", "ownership_pct")
    unowned = off_roster(having_played(newest_rows(players), 1), roster, match_on)
    return f"SELECT {', '.join(MOVER_COLUMNS)}, {pressure_expr} AS transfer_pressure FROM {unowned}"


def squad_latest(players: str, roster: str, match_on: str = "web_name") -> str:
    """Select the role and all silver columns for each rostered player in the latest snapshot."""
    return f"SELECT role, {', '.join(SILVER_PLAYER_COLUMNS)} FROM {on_roster(newest_rows(players), roster, match_on)}"


def value_vs_ownership(
    players: str, min_minutes: int = REGULAR_PLAYER_MIN_MINUTES
) -> str:
    """Select value for money and ownership for regular players, to identify cheap, low-ownership performers."""
    return f"SELECT {', '.join(VALUE_COLUMNS)} FROM {having_played(newest_rows(players), min_minutes)}"


def transfer_log(
    transfers: str, players: str, columns: Sequence[str] = TRANSFER_COLUMNS
) -> str:
    """Select all transfers with names and prices. Rows repeat per snapshot and per name of a renamed player."""
    return newest_gameweek_first(with_player_names(transfers, players), columns)
