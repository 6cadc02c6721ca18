"""The landing zone, where a fetcher writes raw feed responses for the capture job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchledger.functions.parsing import to_utc_date
from pitchledger.sources.folders import PartitionedJsonTable
from pitchledger.sources.tables import SCHEMAS

RESPONSE_PATH_PATTERN = r"/(\d+)/(\d{8}T\d{6}Z)/([a-z]+)(?:-(\d+))?\.json(?:\.gz)?$"


def _landing_zone(spark: SparkSession, path: str) -> PartitionedJsonTable:
    return PartitionedJsonTable(
        spark, path, f"{SCHEMAS['feed_payloads']}, snapshot_date date"
    )


def land_payloads(payloads_df: DataFrame, path: str) -> None:
    """Append responses to a landing zone as date-partitioned JSON Lines, with feed, league, entry and timestamp."""
    dated_df = payloads_df.selectExpr(
        "*", f"{to_utc_date('snapshot_ts')} AS snapshot_date"
    )
    _landing_zone(payloads_df.sparkSession, path).append(dated_df)


def read_landed(
    spark: SparkSession, path: str, days: list[str] | None = None
) -> DataFrame:
    """Read responses from a landing zone, optionally limited to the UTC dates in `days`."""
    return _landing_zone(spark, path).read(days).drop("snapshot_date")


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw responses stored one per file as `<league>/<yyyyMMddTHHmmssZ>/<feed>[-<entry>].json[.gz]`."""

    def extract_path_group(group: int) -> str:
        return f"nullif(regexp_extract(_metadata.file_path, r'{RESPONSE_PATH_PATTERN}', {group}), '')"

    files_df = spark.read.text(
        path,
        wholetext=True,
        recursiveFileLookup=True,
        pathGlobFilter="*.{json,json.gz}",
    )
    path_error_expr = (
        "raise_error(concat('Not a response file: ', _metadata.file_path))"
    )
    return files_df.selectExpr(
        f"coalesce({extract_path_group(3)}, {path_error_expr}) AS feed",
        f"""to_timestamp({extract_path_group(2)}, "yyyyMMdd'T'HHmmssX") AS snapshot_ts""",
        f"bigint({extract_path_group(1)}) AS league_id",
        f"{extract_path_group(4)} AS entry_id",
        "value AS payload",
    )
