"""Definitions of the eight daily snapshot tables, including their source feeds and derived columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from pitchledger.functions.documents import (
    any_has_field,
    array_at,
    first_flagged_gameweek,
    value_at,
)
from pitchledger.functions.market import tenths_to_millions, net_transfers
from pitchledger.functions.parsing import parse_number, quoted
from pitchledger.ingest.records import decode_records
from pitchledger.sources import tables

LEAGUE_SCOPE = ("league_id", "snapshot_date")
ENTRY_SCOPE = ("league_id", "entry_id", "snapshot_date")


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the string `columns` as numbers. Invalid values become null, and missing columns are skipped."""
    return df.selectExpr(
        *(
            f"{parse_number(name)} AS {name}" if name in columns else quoted(name)
            for name in df.columns
        )
    )


def scale_tenths(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Add each monetary column, converted to millions, under its target name. Missing columns are skipped."""
    scaled_exprs = (
        f"{tenths_to_millions(source)} AS {target}"
        for source, target in column_mapping.items()
        if source in df.columns
    )
    return df.selectExpr("*", *scaled_exprs)


@dataclass(frozen=True)
class DailyTable:
    """Specification for building one table from a feed's captures.

    `path` is the JSON path of the record array; if None, the payload itself is the only record. `per_capture` holds
    SQL expressions over a capture's document. `derived` holds SQL expressions over a record's columns and the
    `per_capture` columns, which are intermediate and not stored.
    """

    name: str
    feed: str
    scope: tuple[str, ...]
    path: str | None
    fields: str
    number_text: tuple[str, ...] = ()
    money: Mapping[str, str] = field(default_factory=dict)
    per_capture: Mapping[str, str] = field(default_factory=dict)
    derived: Mapping[str, str] = field(default_factory=dict)

    def records(self, element_type: str = "variant") -> str:
        """Return the SQL expression for a capture's record array, with each record read as `element_type`."""
        return (
            array_at(self.path, element_type)
            if self.path
            else f"array({value_at('$', element_type)})"
        )

    def with_units(self, df: DataFrame) -> DataFrame:
        """Parse numeric string columns and add the monetary columns in millions."""
        return scale_tenths(coerce_numeric(df, self.number_text), self.money)

    def rows(self, captures: DataFrame) -> DataFrame:
        """Return one row per record in `captures`, with all source fields and the capture's metadata columns."""
        enriched = captures.selectExpr(
            "*" if "entry_id" in self.scope else "* EXCEPT (entry_id)",
            *(f"{expr} AS {name}" for name, expr in self.per_capture.items()),
        )
        decoded = decode_records(
            enriched, self.records, self.fields, [*self.money.values(), *self.derived]
        )
        derived_exprs = (f"{expr} AS {name}" for name, expr in self.derived.items())
        return (
            self.with_units(decoded)
            .selectExpr("*", *derived_exprs)
            .drop(*self.per_capture)
        )


def _build_lookup_arrays(name: str, path: str, fields: str) -> dict[str, str]:
    """Build SQL for a bootstrap array and its ids, reversed so that a duplicate id resolves to its last record."""
    array_expr = f"reverse({array_at(path, f'struct<id: string, {fields}>')})"
    return {
        name: array_expr,
        f"{name}_ids": f"try_cast({array_expr}.id AS array<bigint>)",
    }


def _lookup_expr(array_col: str, key: str) -> str:
    return f"get({array_col}, int(array_position({array_col}_ids, {key})) - 1)"


# Teams and positions are in the same payload as the players, so the lookups need no join.
PLAYERS = DailyTable(
    "player_daily",
    "bootstrap",
    LEAGUE_SCOPE,
    "$.elements",
    tables.PLAYER_FIELDS,
    number_text=tables.NUMERIC_STRING_FIELDS,
    money={
        "now_cost": "price_m",
        "cost_change_event": "cost_change_event_m",
        "cost_change_start": "cost_change_start_m",
    },
    per_capture={
        **_build_lookup_arrays("_teams", "$.teams", "name: string, short_name: string"),
        **_build_lookup_arrays(
            "_positions", "$.element_types", "singular_name_short: string"
        ),
        "_counts_in": any_has_field("$.elements", "transfers_in_event"),
        "_counts_out": any_has_field("$.elements", "transfers_out_event"),
        "_gameweek": first_flagged_gameweek("is_current"),
    },
    derived={
        "team_name": f"{_lookup_expr('_teams', 'team')}.name",
        "team_short": f"{_lookup_expr('_teams', 'team')}.short_name",
        "position": f"{_lookup_expr('_positions', 'element_type')}.singular_name_short",
        "net_transfers_event": net_transfers(
            "if(_counts_in, transfers_in_event, 0)",
            "if(_counts_out, transfers_out_event, 0)",
        ),
        "current_gw": "_gameweek",
    },
)
TEAMS = DailyTable(
    "teams_daily", "bootstrap", LEAGUE_SCOPE, "$.teams", tables.TEAM_FIELDS
)
GAMEWEEKS = DailyTable(
    "events_daily",
    "bootstrap",
    LEAGUE_SCOPE,
    "$.events",
    f"{tables.GAMEWEEK_FIELDS}, top_player struct<id: bigint, points: bigint>",
)
FIXTURES = DailyTable("fixtures", "fixtures", LEAGUE_SCOPE, "$", tables.FIXTURE_FIELDS)
ENTRIES = DailyTable(
    "my_entry", "entry", ENTRY_SCOPE, None, f"id bigint, {tables.ENTRY_FIELDS}"
)
HISTORY = DailyTable(
    "my_gw_history",
    "history",
    ENTRY_SCOPE,
    "$.current",
    tables.HISTORY_FIELDS,
    money={"value": "value_m", "bank": "bank_m"},
)
PICKS = DailyTable(
    "my_picks",
    "picks",
    ENTRY_SCOPE,
    "$.picks",
    tables.PICK_FIELDS,
    per_capture={"_chip": value_at("$.active_chip", "string")},
    derived={"active_chip": "_chip"},
)
TRANSFERS = DailyTable(
    "my_transfers",
    "transfers",
    ENTRY_SCOPE,
    "$",
    tables.TRANSFER_FIELDS,
    money={"element_in_cost": "element_in_m", "element_out_cost": "element_out_m"},
)

DAILY_TABLES = (PLAYERS, TEAMS, GAMEWEEKS, FIXTURES, ENTRIES, HISTORY, PICKS, TRANSFERS)
