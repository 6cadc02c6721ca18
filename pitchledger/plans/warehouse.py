"""Warehouse load job: builds bronze tables, silver tables and gold views in one namespace from the daily tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial
from itertools import compress

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from pitchledger.entities import get_roster_join_key
from pitchledger.ingest.store import SnapshotStore
from pitchledger.ingest.tables import DAILY_TABLES
from pitchledger.operators.evolution import union_all
from pitchledger.operators.nested import flatten_structs, stringify_complex
from pitchledger.plans import gold
from pitchledger.plans.silver import silver_players, silver_transfers
from pitchledger.quality.loads import snapshot_freshness
from pitchledger.runtime import run_concurrently, size_shuffles_for
from pitchledger.sources.catalog import Namespace

logger = logging.getLogger(__name__)

BRONZE_TABLES = {table.name: f"bronze_{table.name}" for table in DAILY_TABLES}
BRONZE_PLAYERS = BRONZE_TABLES["player_daily"]
SILVER_PLAYERS = "silver_player_daily"
SILVER_TRANSFERS = "silver_my_transfers"
ROSTER = "gold_my_squad"

SILVER_TABLES: dict[str, tuple[Callable[[DataFrame], DataFrame], str]] = {
    SILVER_PLAYERS: (silver_players, BRONZE_PLAYERS),
    SILVER_TRANSFERS: (silver_transfers, BRONZE_TABLES["my_transfers"]),
}
GOLD_VIEWS: dict[str, tuple[Callable[..., str], tuple[str, ...]]] = {
    "gold_movers": (gold.movers, (SILVER_PLAYERS, ROSTER)),
    "gold_my_squad_latest": (gold.squad_latest, (SILVER_PLAYERS, ROSTER)),
    "gold_value_vs_ownership": (gold.value_vs_ownership, (SILVER_PLAYERS,)),
    "gold_my_transfer_log": (gold.transfer_log, (SILVER_TRANSFERS, BRONZE_PLAYERS)),
}
ALL_OBJECTS = (*BRONZE_TABLES.values(), *SILVER_TABLES, ROSTER, *GOLD_VIEWS)


@dataclass(frozen=True)
class LoadReport:
    """Result of a load run: the objects built and the freshness of the player snapshots, if any exist."""

    namespace: Namespace
    built: frozenset[str]
    freshness: Row | None

    def objects(self) -> DataFrame:
        """List each warehouse object with its type, its state (`built` or `skipped`) and its row count if built."""

        def build_status_query(name: str) -> str:
            object_type = "view" if name in GOLD_VIEWS else "table"
            if name not in self.built:
                return f"SELECT '{name}', '{object_type}', 'skipped', bigint(NULL)"
            return f"SELECT '{name}', '{object_type}', 'built', count(*) FROM {self.namespace.qualified(name)}"

        status_df = self.namespace.spark.sql(
            " UNION ALL ".join(map(build_status_query, ALL_OBJECTS))
        )
        return status_df.toDF("object_name", "object_type", "state", "n_rows")


def load_bronze_tables(
    daily_tables: Mapping[str, DataFrame] | SnapshotStore, namespace: Namespace
) -> list[str]:
    """Flatten each non-empty daily table, overwrite its bronze table, and return the bronze table names.

    The date partitions of a `SnapshotStore` are copied file by file, without a shuffle.
    """
    from_store = isinstance(daily_tables, SnapshotStore)
    tables = daily_tables.read_tables() if from_store else daily_tables

    def load_table(name: str) -> bool:
        if tables[name].isEmpty():
            return False
        flattened_df = stringify_complex(flatten_structs(tables[name]))
        namespace.replace_table(BRONZE_TABLES[name], flattened_df, grouped=from_store)
        return True

    loaded = run_concurrently(
        namespace.spark, (partial(load_table, name) for name in tables)
    )
    return [BRONZE_TABLES[name] for name in compress(tables, loaded)]


def bronze_summary(namespace: Namespace, table_names: Iterable[str]) -> DataFrame:
    """Return the partition count, row count and snapshot date range of each given table."""
    empty_df = namespace.spark.sql(
        "SELECT '' AS table_name, date(NULL) AS snapshot_date LIMIT 0"
    )
    date_dfs = (
        namespace.read(name).selectExpr(f"'{name}' AS table_name", "snapshot_date")
        for name in table_names
    )
    return (
        union_all([empty_df, *date_dfs])
        .groupBy("table_name")
        .agg(
            F.expr("count(DISTINCT snapshot_date) AS n_partitions"),
            F.expr("count(*) AS n_rows"),
            F.expr("min(snapshot_date) AS oldest"),
            F.expr("max(snapshot_date) AS newest"),
        )
    )


def build_silver_tables(namespace: Namespace) -> list[str]:
    """Rebuild each silver table whose bronze table exists, and return their names.

    Computing trends sorts the full player history, so the shuffle partition count scales with its row count.
    """
    buildable_tables = [
        name for name, (_, source) in SILVER_TABLES.items() if namespace.has(source)
    ]

    def build_table(name: str) -> None:
        transform, source = SILVER_TABLES[name]
        namespace.replace_table(name, transform(namespace.read(source)))

    with size_shuffles_for(
        namespace.spark,
        [namespace.read(BRONZE_PLAYERS)] if SILVER_PLAYERS in buildable_tables else [],
    ):
        run_concurrently(
            namespace.spark, (partial(build_table, name) for name in buildable_tables)
        )
    return buildable_tables


def publish_view(name: str, namespace: Namespace) -> bool:
    """Create or replace the gold view `name`. Skip it and return False if a source table is missing.

    The roster is joined on `player_id` if it has that column, and on player name otherwise.
    """
    build_query, sources = GOLD_VIEWS[name]
    if not all(map(namespace.has, sources)):
        return False
    join_kwargs = (
        {"match_on": get_roster_join_key(namespace.read(ROSTER))}
        if ROSTER in sources
        else {}
    )
    namespace.replace_view(
        name, build_query(*map(namespace.qualified, sources), **join_kwargs)
    )
    return True


def _load_roster(namespace: Namespace, roster: DataFrame | None) -> list[str]:
    if roster is None:
        return []
    namespace.replace_table(ROSTER, roster)
    return [ROSTER]


def _report_freshness(namespace: Namespace, as_of: date) -> Row | None:
    if not namespace.has(BRONZE_PLAYERS):
        logger.warning("There are no player snapshots yet.")
        return None
    freshness = snapshot_freshness(namespace.read(BRONZE_PLAYERS), [as_of]).first()
    level, status = (
        (logging.INFO, "fresh") if freshness.is_fresh else (logging.WARNING, "stale")
    )
    logger.log(
        level,
        "Player snapshots of %s to %s are %s on %s.",
        freshness.oldest,
        freshness.newest,
        status,
        as_of,
    )
    return freshness


def rebuild_warehouse(
    daily_tables: Mapping[str, DataFrame] | SnapshotStore,
    roster: DataFrame | None,
    namespace: Namespace,
    as_of: date | None = None,
) -> LoadReport:
    """Rebuild all tables and views from `daily_tables` (keyed by name, or a store), skipping any with missing input.

    `roster` has a `role` column and either `web_name` or `player_id`. Tables without input keep their rows; the
    rest are overwritten from the full history, so the job is safe to rerun after an interruption. Freshness of
    the latest snapshot is reported relative to `as_of`, which defaults to the current UTC date.
    """
    built = load_bronze_tables(daily_tables, namespace)
    silver_tables, roster_tables, freshness = run_concurrently(
        namespace.spark,
        (
            partial(build_silver_tables, namespace),
            partial(_load_roster, namespace, roster),
            partial(_report_freshness, namespace, as_of or datetime.now(UTC).date()),
        ),
    )
    built += [
        *silver_tables,
        *roster_tables,
        *(name for name in GOLD_VIEWS if publish_view(name, namespace)),
    ]
    for name in ALL_OBJECTS:
        if name not in built:
            logger.info("Skipped %s: its input is missing.", name)
    return LoadReport(namespace, frozenset(built), freshness)
