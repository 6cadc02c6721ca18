"""A catalog of every field observed in the feeds, for detecting schema drift such as new fields and type changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.ingest import tables
from pitchledger.ingest.captures import parse_payloads
from pitchledger.operators.evolution import union_all
from pitchledger.runtime import checkpoint_and_aggregate

RECORD_SETS = {
    "elements": tables.PLAYERS,
    "teams": tables.TEAMS,
    "events": tables.GAMEWEEKS,
    "fixtures": tables.FIXTURES,
    "entry": tables.ENTRIES,
    "history": tables.HISTORY,
    "picks": tables.PICKS,
    "transfers": tables.TRANSFERS,
}
JSON_TYPE_SQL = """
    CASE left(schema_of_variant(value), 4)
        WHEN 'VOID' THEN NULL WHEN 'OBJE' THEN 'object' WHEN 'ARRA' THEN 'array'
        WHEN 'BOOL' THEN 'boolean' WHEN 'STRI' THEN 'string' ELSE 'number' END"""


def _extract_records(payloads: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"'{name}', if(feed = '{table.feed}', {table.records()}, NULL)"
        for name, table in RECORD_SETS.items()
    )
    return (
        parse_payloads(payloads.distinct())
        .selectExpr(
            "snapshot_date",
            f"stack({len(RECORD_SETS)}, {stack_args}) AS (record_set, records)",
        )
        .selectExpr(
            "record_set",
            "snapshot_date",
            "'' AS prefix",
            "1L AS n_values",
            "explode(records) AS object",
        )
    )


def _count_fields(objects: DataFrame) -> DataFrame:
    """Count the fields at one nesting level. Nested objects are kept as JSON strings for the next pass to parse."""
    return (
        objects.selectExpr(
            "* EXCEPT (object)",
            "explode(try_cast(object AS map<string, variant>)) AS (name, value)",
        )
        .selectExpr(
            "*", "concat(prefix, name) AS field_path", f"{JSON_TYPE_SQL} AS kind"
        )
        .withColumn("nested", F.expr("if(kind = 'object', to_json(value), NULL)"))
        .groupBy("record_set", "snapshot_date", "field_path", "kind", "nested")
        .agg(F.expr("sum(n_values) AS n_values"))
    )


def build_field_catalog(payloads: DataFrame) -> DataFrame:
    """Return the occurrence count, null count, date range and JSON types per record set and dotted field path.

    The payloads are scanned once. Each deeper nesting level is computed from the aggregated level above it.
    """
    leaf_dfs = []
    objects = _extract_records(payloads)
    has_nested = True
    while has_nested:
        field_counts, has_nested = checkpoint_and_aggregate(
            _count_fields(objects), "count(nested) > 0"
        )
        leaf_dfs.append(field_counts.filter("nested IS NULL"))
        objects = field_counts.filter("nested IS NOT NULL").selectExpr(
            "record_set",
            "snapshot_date",
            "field_path || '.' AS prefix",
            "n_values",
            "parse_json(nested) AS object",
        )
    return (
        union_all(leaf_dfs)
        .groupBy("record_set", "field_path")
        .agg(
            F.expr("sum(n_values) AS n_values"),
            F.expr("sum(if(kind IS NULL, n_values, 0)) AS n_null"),
            F.expr("min(snapshot_date) AS first_day"),
            F.expr("max(snapshot_date) AS last_day"),
            F.expr("array_join(sort_array(collect_set(kind)), ',') AS kinds"),
        )
    )
