from __future__ import annotations

import logging

import pytest

from pitchledger.ingest.backfill import build_daily_tables
from pitchledger.plans import gold, queries
from pitchledger.plans.refresh import daily_refresh
from pitchledger.plans.silver import silver_players
from pitchledger.plans.warehouse import load_bronze_tables, rebuild_warehouse
from pitchledger.sources.catalog import Namespace
from tests.support import (
    add_input_file,
    assert_rows,
    bootstrap,
    capture,
    day,
    make_df,
    table,
)

FIELDS = "day id web_name now_cost selected_by_percent transfers_in_event transfers_out_event total_points minutes"
PLAYERS = [
    dict(zip(FIELDS.split(), values))
    for values in [
        (9, 1, "Ávila", 55, "8.0", 500_000, 100_000, 22, 180),
        (9, 2, "Berg", 40, "2.0", 0, 50_000, 10, 179),
        (9, 3, "Berg", 60, "5.0", 0, 0, 0, 270),
        (9, 4, "Cole", 45, "0.0", 5, 20, -1, 1),
        (9, 5, "Dunn", 0, "1.0", None, 3, 4, 0),
        (8, 4, "J.Cole", 45, "0.0", 0, 0, 0, 0),
        (8, 6, "Ekwe", 50, "1.0", 0, 0, 30, 900),
    ]
]
TRANSFERS = [
    {"day": 8, "entry_id": "1", "event": 1, "element_out": 6, "element_in": 1},
    {"day": 9, "entry_id": "1", "event": 1, "element_out": 6, "element_in": 1},
    {"day": 9, "entry_id": "1", "event": None, "element_out": 5, "element_in": 5},
    {"day": 9, "entry_id": "1", "event": 2, "element_out": 77, "element_in": 4},
]
ROSTER = [
    {"web_name": "Berg", "role": "XI"},
    {"web_name": "Avila", "role": "Bench"},
    {"web_name": "Ekwe", "role": "Bench"},
]


def make_daily_tables(spark, players, transfers=()):
    rows_by_table = {
        "player_snapshots": players,
        "transfer_snapshots": transfers,
        "team_snapshots": [],
        "element_types": [],
    }
    return build_daily_tables(
        {name: table(spark, name, rows) for name, rows in rows_by_table.items()}
    )


@pytest.fixture(scope="module")
def warehouse(spark):
    namespace = Namespace.scratch(spark)
    rebuild_warehouse(
        make_daily_tables(spark, PLAYERS, TRANSFERS),
        table(spark, "roster", ROSTER),
        namespace,
    )
    return namespace


def test_trends_lag_by_snapshot_and_respect_nulls(spark):
    series = [
        (1, 50, "1.0", None, None, None, None, None, 0.0),
        (2, 50, "1.5", 1.0, 0.5, None, None, 0.0, 0.0),
        (3, 51, "2.0", 1.5, 0.5, None, None, 0.1, 0.1),
        (4, 51, "n/a", 2.0, None, None, None, 0.0, 0.1),
        (6, 52, "4.0", None, None, 2.5, None, 0.1, 0.2),
        (7, 52, "4.5", 4.0, 0.5, 2.5, None, 0.0, 0.2),
        (8, 51, "6.0", 4.5, 1.5, None, None, -0.1, 0.1),
        (9, 55, "8.0", 6.0, 2.0, 4.0, 7.0, 0.4, 0.5),
    ]
    rows = [
        {"id": 1, "day": day_num, "now_cost": cost, "selected_by_percent": ownership}
        for day_num, cost, ownership, *_ in series
    ]
    silver_df = silver_players(make_daily_tables(spark, rows * 2)["player_daily"])
    trends_df = silver_df.select("snapshot_date", *silver_df.columns[-7:-1])
    assert_rows(
        trends_df, [(day(day_num), *expected) for day_num, _, _, *expected in series]
    )


def test_movers_exclude_zero_minutes_and_exact_roster_name_matches(warehouse):
    assert_rows(
        warehouse.read("gold_movers").select("web_name", "transfer_pressure"),
        [("Ávila", 0.5), ("Cole", None)],
    )


def test_squad_includes_all_name_matches_in_latest_snapshot(warehouse):
    assert_rows(
        warehouse.read("gold_my_squad_latest").select("role", "player_id"),
        [("XI", 2), ("XI", 3)],
    )


def test_roster_supports_player_id_join_key(spark, warehouse):
    roster_df = make_df(spark, "player_id bigint, role string", [(3, "XI")])
    squad_df = spark.sql(
        gold.squad_latest(
            warehouse.qualified("silver_player_daily"), "{ids}", "player_id"
        ),
        ids=roster_df,
    )
    assert_rows(squad_df.select("player_id", "web_name"), [(3, "Berg")])


def test_value_view_requires_at_least_180_minutes(warehouse):
    assert_rows(
        warehouse.read("gold_value_vs_ownership").select(
            "minutes", "points_per_million"
        ),
        [(180, 4.0), (270, None)],
    )


def test_transfer_log_fans_out_per_capture_and_name_and_sorts_by_gameweek_desc(
    warehouse,
):
    transfer_log_df = warehouse.read("gold_my_transfer_log")
    assert [row.gameweek for row in transfer_log_df.collect()] == [2, 2, 1, 1, None]
    expected = [
        (None, "Cole"),
        (None, "J.Cole"),
        ("Ekwe", "Ávila"),
        ("Ekwe", "Ávila"),
        ("Dunn", "Dunn"),
    ]
    assert_rows(transfer_log_df.select("sold", "bought"), expected)


def test_stages_without_input_are_skipped_and_views_reflect_table_updates(
    spark, caplog
):
    namespace = Namespace.scratch(spark)
    with caplog.at_level(logging.INFO, "pitchledger"):
        report = rebuild_warehouse(
            make_daily_tables(spark, PLAYERS),
            table(spark, "roster", ROSTER),
            namespace,
            as_of=day(11),
        )
    for name in ("bronze_my_transfers", "silver_my_transfers", "gold_my_transfer_log"):
        assert (
            name not in report.built
            and not namespace.has(name)
            and f"Skipped {name}" in caplog.text
        )
    assert "stale" in caplog.text and report.freshness.n_snapshots == 2

    namespace.replace_table(
        "gold_my_squad",
        table(spark, "roster", [{"web_name": "Ávila"}, {"web_name": "Berg"}]),
    )
    assert_rows(namespace.read("gold_movers").select("web_name"), [("Cole",)])


def test_bronze_load_overwrites_data_and_schema_but_skips_empty_input(spark, tmp_path):
    (tmp_path / "bronze_fixtures").mkdir()
    (tmp_path / "bronze_fixtures" / "part-left-by-a-stopped-run").touch()
    namespace = Namespace(spark, "bronze_reloads", str(tmp_path))
    nested_schema = (
        "score struct<home: bigint>, stats array<bigint>, snapshot_date date"
    )
    rows_by_schema = {
        "id bigint, snapshot_date date": [(1, day(1))],
        nested_schema: [({"home": 2}, [1, None], day(2))],
    }
    for schema, rows in rows_by_schema.items():
        assert load_bronze_tables(
            {"fixtures": make_df(spark, schema, rows)}, namespace
        ) == ["bronze_fixtures"]
    assert (
        load_bronze_tables({"fixtures": make_df(spark, nested_schema, [])}, namespace)
        == []
    )
    assert namespace.read("bronze_fixtures").columns == [
        "score.home",
        "stats",
        "snapshot_date",
    ]
    assert_rows(namespace.read("bronze_fixtures"), [(2, "[1,null]", day(2))])


def test_daily_refresh_is_incremental_and_idempotent(spark, tmp_path):
    def make_player(ownership, **overrides):
        return {"id": 1, "minutes": 90, "selected_by_percent": ownership, **overrides}

    namespace = Namespace(spark, "daily_runs")
    roster_df = table(spark, "roster", [])
    day1_captures = [
        capture("bootstrap", bootstrap(make_player("1.0", shirt=4)), day=1)
    ]
    day2_captures = [
        capture(
            "bootstrap",
            bootstrap(
                make_player("2.0"),
                make_player("3.0", shirt="No. 4"),
                make_player("4.0", id=None),
            ),
            day=2,
        ),
        capture("bootstrap", bootstrap(make_player("5.0")), day=2, league=2),
    ]
    for captures, expected in [
        (day1_captures, (1.0, None)),
        (day2_captures, (3.0, 2.0)),
        (day2_captures, (3.0, 2.0)),
    ]:
        daily_refresh(
            table(spark, "feed_payloads", captures), roster_df, str(tmp_path), namespace
        )
        assert_rows(
            namespace.read("gold_movers").select("ownership_pct", "ownership_chg_1d"),
            [expected],
        )


def test_failed_rebuild_leaves_tables_and_views_unchanged(spark, warehouse):
    failing_df = make_daily_tables(spark, PLAYERS[:1])["player_daily"].selectExpr(
        "*", "raise_error('disk full') AS fault"
    )
    with pytest.raises(Exception, match="disk full"):
        rebuild_warehouse({"player_daily": failing_df}, None, warehouse)
    assert warehouse.read("bronze_player_daily").count() == len(PLAYERS)
    assert warehouse.read("gold_my_transfer_log").count() == 5


def test_replace_table_retains_previous_files_for_in_flight_readers(spark):
    namespace = Namespace.scratch(spark)
    namespace.replace_table("numbers", spark.range(1))
    for n_rows in (2, 3):
        previous_files = namespace.read("numbers").inputFiles()
        namespace.replace_table("numbers", spark.range(n_rows))
        assert (
            spark.read.parquet(*previous_files).count(),
            namespace.read("numbers").count(),
        ) == (n_rows - 1, n_rows)


def test_loads_players_without_teams_fixtures_or_transfers(spark, tmp_path):
    add_input_file(tmp_path, "player_snapshots", PLAYERS)
    add_input_file(tmp_path, "roster", ROSTER)
    expected_counts = {
        "bronze_player_daily": 7,
        "silver_player_daily": 7,
        "gold_my_squad": 3,
    }
    expected_counts |= {
        "gold_movers": 2,
        "gold_my_squad_latest": 2,
        "gold_value_vs_ownership": 2,
    }
    for job in (queries.rebuild_warehouse, queries.rebuild_without_entries):
        assert_rows(
            job(spark, str(tmp_path)).select("object_name", "n_rows").dropna(),
            expected_counts.items(),
        )
    for stage, n_columns in (
        (queries.silver_my_transfers, 8),
        (queries.gold_my_transfer_log, 6),
    ):
        assert stage(spark, str(tmp_path)).toArrow().shape == (0, n_columns)


def test_loads_transfers_without_players_or_roster(spark, tmp_path):
    add_input_file(tmp_path, "transfer_snapshots", TRANSFERS)
    expected = [
        ("bronze_my_transfers", "table", 4),
        ("silver_my_transfers", "table", 4),
    ]
    assert_rows(queries.rebuild_warehouse(spark, str(tmp_path)), expected)
    assert_rows(
        queries.rebuild_without_entries(spark, str(tmp_path)).select("state"),
        [("skipped",)] * 15,
    )
    assert_rows(
        queries.gold_my_transfer_log(spark, str(tmp_path)).select("sold", "bought"),
        [(None, None)] * 4,
    )
