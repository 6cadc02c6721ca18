"""Tests for physical plan properties that cannot be verified from query results on small tables."""

from __future__ import annotations

import re

import pytest

from pitchledger.analytics import queries
from pitchledger.ingest.backfill import read_daily_tables
from pitchledger.ingest.captures import check_payloads, get_daily_captures
from pitchledger.operators.joins import lookup
from pitchledger.operators.snapshots import get_latest_rows_per_key
from pitchledger.plans import queries as warehouse_queries
from pitchledger.plans.silver import silver_players
from pitchledger.runtime import checkpoint
from pitchledger.sources.tables import read_table
from tests.support import get_final_plan, settings

LARGE_DATA_CONFS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame in which one key accounts for a third of the rows."""
    with settings(spark, LARGE_DATA_CONFS):
        yield spark.range(0, 150_000, 1, 8).selectExpr(
            "if(id % 3 = 0, 0, id % 5000) AS key",
            "xxhash64(id) AS value",
            "DATE'2024-01-01' AS snapshot_date",
        )


def test_lookup_uses_skew_join_against_unmaterialized_aggregate(skewed):
    joined = lookup(skewed, skewed.groupBy("key").count(), "key")
    assert "skew=true" in get_final_plan(joined.selectExpr("max(value % count)"))


def test_latest_rows_per_key_uses_skew_join(skewed):
    assert "skew=true" in get_final_plan(
        get_latest_rows_per_key(skewed, ["key"])
        .drop("snapshot_date")
        .distinct()
        .groupBy()
        .count()
    )


def test_payload_is_parsed_once_and_feed_filter_is_pushed_down(spark, data_dir):
    captures = get_daily_captures(
        check_payloads(read_table(spark, data_dir, "feed_payloads")), "history"
    )
    plan = get_final_plan(captures.selectExpr("max(length(to_json(document)))"))
    assert plan.count("parseJson") == 1 and "EqualTo(feed,history)" in plan


def test_trends_read_four_columns_and_sort_once(spark, data_dir):
    plan = get_final_plan(queries.calendar_day_trends(spark, data_dir))
    assert len(re.search(r"FileScan parquet \[(.*?)\]", plan)[1].split(",")) == 4
    assert plan.count("Sort [") == 1


def test_silver_players_are_shuffled_and_sorted_once(spark, odd_dir):
    bronze = checkpoint(
        read_daily_tables(spark, odd_dir, "player_snapshots")["player_daily"]
    )
    plan = get_final_plan(silver_players(bronze))
    assert plan.count("Exchange") == plan.count("Sort [") == 1


def test_top_movers_apply_window_group_limit_before_shuffle(spark, data_dir):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        get_final_plan(queries.daily_top_movers(spark, data_dir)),
    )


def test_dashboard_view_prunes_to_latest_partition(spark, odd_dir):
    plan = get_final_plan(warehouse_queries.gold_value_vs_ownership(spark, odd_dir))
    assert re.search(r"PartitionFilters: \[.*snapshot_date#\d+ = Subquery", plan)
    assert "GreaterThanOrEqual(minutes,180)" in plan
