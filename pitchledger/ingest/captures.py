"""Parse and validate captured responses, and select the latest usable capture per day.

A capture is a single response from one feed. A run is the set of captures sharing a league and timestamp.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.functions.documents import (
    array_length,
    first_flagged_gameweek,
    member_count,
    parse_document,
)
from pitchledger.functions.parsing import to_utc_date
from pitchledger.operators.joins import lookup
from pitchledger.runtime import (
    min_coalesced_partitions,
    limit_task_size,
    min_shuffle_partitions,
)

RUN_KEY = ("league_id", "snapshot_ts")
CAPTURE_KEY = ("feed", "league_id", "entry_id", "snapshot_ts")
# Deduplication key: within a feed, a later capture replaces an earlier one with the same values.
CAPTURE_SCOPE = ("league_id", "entry_id", "snapshot_date")

# JSON path of the main record array for each feed that has one.
RECORD_PATHS = {
    "bootstrap": "$.elements",
    "fixtures": "$",
    "history": "$.current",
    "picks": "$.picks",
    "transfers": "$",
}
REQUIRED_BOOTSTRAP_ARRAYS = ("$.teams", "$.element_types", "$.elements")
MAX_TASK_TEXT_BYTES = 128 << 20


@contextmanager
def in_portions(payloads: DataFrame) -> Iterator[DataFrame]:
    """The same responses for a block of `small_tasks`, each with about `MAX_TASK_TEXT_BYTES` of text at most.

    A file's size says little about the text in it, and a row group or gzip file cannot be split. So the text is
    measured, without parsing it, and is shuffled only if some task would get too much. The block's groupings and
    joins are widened to match, or they would gather the text into a fixed number of tasks again.
    """
    with limit_task_size(payloads.sparkSession):
        partition_sizes = payloads.groupBy(F.spark_partition_id()).agg(
            F.expr("sum(octet_length(payload)) AS n_bytes")
        )
        total_bytes, max_bytes = partition_sizes.selectExpr(
            "coalesce(sum(n_bytes), 0)", "coalesce(max(n_bytes), 0)"
        ).first()
        # Round-robin partitioning balances row counts, but payload sizes vary, so target half the limit.
        num_partitions = math.ceil(2 * total_bytes / MAX_TASK_TEXT_BYTES)
        # Hash partitioning is more skewed still. Small partitions are coalesced back up to the target size.
        with min_shuffle_partitions(
            payloads.sparkSession, 2 * num_partitions
        ), min_coalesced_partitions(payloads.sparkSession, num_partitions):
            yield (
                payloads
                if max_bytes <= MAX_TASK_TEXT_BYTES
                else payloads.repartition(num_partitions)
            )


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Add the UTC `snapshot_date` and the parsed `document`, which is null unless the payload is valid JSON.

    JSON allows duplicate keys; the last value is used. Spark only accepts them under a session setting that it
    reads at execution time, so `spark.sql.variant.allowDuplicateKeys` stays enabled after this call.
    """
    payloads.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Exploding a single-element array stops each downstream filter from re-parsing the payload.
    document_expr = f"explode(array({parse_document('payload')})) AS document"
    return payloads.selectExpr(
        "*", f"{to_utc_date('snapshot_ts')} AS snapshot_date", document_expr
    )


def check_payloads(payloads: DataFrame) -> DataFrame:
    """Parse and validate payloads, adding the `status`, `n_records` and `usable` columns.

    The status is the first of `missing`, `malformed`, `incomplete`, `empty` and `ok` that applies. An empty
    fixtures array is still usable, since it means the league has no fixtures.
    """
    length_cases = " ".join(
        f"WHEN '{feed}' THEN {array_length(path)}"
        for feed, path in RECORD_PATHS.items()
    )
    record_count_expr = (
        f"CASE feed {length_cases} WHEN 'entry' THEN int({member_count('$')} > 0) END"
    )
    is_missing_array = " OR ".join(
        f"{array_length(path)} IS NULL" for path in REQUIRED_BOOTSTRAP_ARRAYS
    )
    status_expr = f"""
        CASE WHEN payload IS NULL THEN 'missing'
             WHEN document IS NULL THEN 'malformed'
             WHEN feed = 'bootstrap' AND ({is_missing_array}) THEN 'incomplete'
             WHEN found > 0 THEN 'ok'
             ELSE 'empty' END"""
    return (
        parse_payloads(payloads)
        .withColumn("found", F.expr(record_count_expr))
        .withColumn("status", F.expr(status_expr))
        .selectExpr(
            "* EXCEPT (found)",
            "bigint(if(status = 'ok', found, 0)) AS n_records",
            "status = 'ok' OR (feed = 'fixtures' AND found IS NOT NULL) AS usable",
        )
    )


def filter_by_days(payloads: DataFrame, days: Collection[date | str]) -> DataFrame:
    """Filter payloads to the given UTC days. The timestamp range predicate enables file skipping."""
    if not days:
        return payloads.limit(0)
    days = sorted(date.fromisoformat(str(day)) for day in days)
    start = datetime.combine(days[0], time.min, UTC)
    end = datetime.combine(days[-1], time.max, UTC)
    return payloads.filter(
        F.col("snapshot_ts").between(start, end)
        & F.expr(to_utc_date("snapshot_ts")).isin(days)
    )


def filter_valid_captures(
    checked: DataFrame, feed: str, runs: DataFrame | None = None
) -> DataFrame:
    """Return the usable captures of `feed`.

    Picks are inner-joined to `runs` to add their gameweek `event`. `runs` defaults to the runs in `checked`.
    """
    usable = checked.filter(f"feed = '{feed}' AND usable").select(
        *CAPTURE_SCOPE, "snapshot_ts", "document"
    )
    return (
        lookup(usable, runs or get_run_gameweeks(checked), RUN_KEY, "inner")
        if feed == "picks"
        else usable
    )


def get_bootstrap_runs(checked: DataFrame) -> DataFrame:
    """Return each bootstrap response's run key and current gameweek `event` (null if unusable or none is flagged)."""
    gameweek_expr = f"if(usable, {first_flagged_gameweek('is_current')}, NULL) AS event"
    return checked.filter("feed = 'bootstrap'").selectExpr(*RUN_KEY, gameweek_expr)


def get_run_gameweeks(checked: DataFrame) -> DataFrame:
    """Return the current gameweek, as `event`, for each run whose bootstrap response flags one."""
    return get_bootstrap_runs(checked).filter("event IS NOT NULL").distinct()


def deduplicate_captures(
    captures: DataFrame, key_cols: Sequence[str] = CAPTURE_SCOPE
) -> DataFrame:
    """Keep the latest capture per key. Partial aggregation drops reruns and redeliveries before the shuffle."""
    value_cols = ", ".join(name for name in captures.columns if name not in key_cols)
    latest = captures.groupBy(*key_cols).agg(
        F.expr(f"max_by(struct({value_cols}), snapshot_ts) AS capture")
    )
    return latest.select(*key_cols, "capture.*")


def get_daily_captures(
    checked: DataFrame, feed: str, runs: DataFrame | None = None
) -> DataFrame:
    """Return the latest usable capture of `feed` per league, entry and day. Unusable captures are ignored."""
    return deduplicate_captures(filter_valid_captures(checked, feed, runs))


def current_next_gameweek(payloads: DataFrame) -> DataFrame:
    """Return each league's current and next gameweek per day, using the first gameweek with each flag."""
    return get_daily_captures(check_payloads(payloads), "bootstrap").selectExpr(
        "league_id",
        "snapshot_date",
        f"{first_flagged_gameweek('is_current')} AS current_gw",
        f"{first_flagged_gameweek('is_next')} AS next_gw",
    )
