"""Entry points that run the data quality reports on a directory of input tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pitchledger.quality import integrity, loads, names
from pitchledger.quality.field_catalog import build_field_catalog
from pitchledger.sources.tables import SNAPSHOT_TABLES, read_table, read_tables

# Fixed dates keep the report reproducible. Scheduled runs pass their own run date.
FRESHNESS_CHECK_DAYS = (date(2025, 9, 18), date(2025, 9, 19))


def snapshot_freshness(
    spark: SparkSession, data_dir: str, as_of: Sequence[date] = FRESHNESS_CHECK_DAYS
) -> DataFrame:
    """Report the number of player snapshots and whether the latest is fresh on each `as_of` date."""
    return loads.snapshot_freshness(
        read_table(spark, data_dir, "player_snapshots"), as_of
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per snapshot table and day to detect missing days, partial loads and duplicates."""
    return loads.load_audit(
        {name: read_table(spark, data_dir, name) for name in SNAPSHOT_TABLES}
    )


def snapshot_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the team, position and player lookups that would silently produce nulls, per day."""
    sources = (
        "player_snapshots",
        "team_snapshots",
        "element_types",
        "fixture_snapshots",
    )
    return integrity.integrity_report(
        *read_tables(spark, data_dir, *sources, "pick_snapshots", "transfer_snapshots")
    )


def numeric_coercion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily parse results and failures for the numeric string columns of the player snapshots."""
    return integrity.coercion_report(read_table(spark, data_dir, "player_snapshots"))


def payload_field_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field observed in the feeds, at any nesting depth, with its JSON types."""
    return build_field_catalog(read_table(spark, data_dir, "feed_payloads"))


def name_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all distinct player names with their sort rank, as a reference for fixing roster spellings."""
    return names.name_directory(read_table(spark, data_dir, "player_snapshots"))


def roster_spelling_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unmatched or ambiguous roster names, and suggest the closest spelling for unknown ones."""
    return names.roster_spelling_check(
        *read_tables(spark, data_dir, "player_snapshots", "roster")
    )
