from __future__ import annotations

import json

from pitchledger.cli import main
from pitchledger.registry import all_queries
from pitchledger.specs import load_spec_sql
from tests.support import assert_matches_sql, assert_rows, bootstrap


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions.keys() == all_queries().keys()
        and "None" not in descriptions.values()
    )


def test_query_writes_result_to_parquet(spark, odd_dir, tmp_path):
    main(
        [
            "query",
            "fixture_reschedules",
            "--data",
            odd_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "result")),
        all_queries()["fixture_reschedules"](spark, odd_dir),
    )


def test_daily_pipeline_runs_from_response_files_and_csv_roster(
    spark, tmp_path, capsys
):
    run_dir = tmp_path / "responses" / "1" / "20240101T060000Z"
    run_dir.mkdir(parents=True)
    players = [
        {"id": 1, "web_name": "Ávila", "minutes": 90},
        {"id": 2, "web_name": "Berg", "minutes": 90},
    ]
    (run_dir / "bootstrap.json").write_text(json.dumps(bootstrap(*players)))
    (tmp_path / "roster.csv").write_text("web_name,role\nÁvila,XI\n", encoding="utf-8")

    input_args = f"--payloads {tmp_path}/responses --format responses --roster {tmp_path}/roster.csv"
    main(
        f"refresh {input_args} --root {tmp_path}/store --namespace from_command_line --day 2024-01-01".split()
    )
    assert "gold_movers" in capsys.readouterr().out
    assert_rows(
        spark.table("from_command_line.gold_movers").select("web_name"), [("Berg",)]
    )

    (tmp_path / "ids.csv").write_text("role,player_id\nXI,2\n")
    main(
        f"rebuild --roster {tmp_path}/ids.csv --root {tmp_path}/store --namespace from_command_line".split()
    )
    assert_rows(
        spark.table("from_command_line.gold_my_squad_latest").select(
            "role", "web_name"
        ),
        [("XI", "Berg")],
    )

    main(
        f"replay --root {tmp_path}/store --target {tmp_path}/replayed --day 2024-01-01".split()
    )
    assert spark.read.parquet(f"{tmp_path}/replayed/player_daily").count() == 2


def test_rebuild_after_backfill_matches_rebuild_from_snapshot_tables(
    spark, odd_dir, tmp_path
):
    main(f"backfill --data {odd_dir} --root {tmp_path}/store".split())
    warehouse_args = f"--roster {odd_dir}/roster.parquet --namespace backfilled --location {tmp_path}/warehouse"
    main(
        f"rebuild --root {tmp_path}/store {warehouse_args} --as-of 2024-01-22 --output {tmp_path}/report".split()
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/report").drop("state"),
        odd_dir,
        load_spec_sql("rebuild_warehouse"),
    )
    assert (tmp_path / "warehouse" / "silver_player_daily").is_dir()


def test_stream_processes_available_data_and_stops(spark, odd_dir, tmp_path, capsys):
    main(["stream", "roster-alerts", "--data", odd_dir, "--target", str(tmp_path)])
    assert "now_cost" in capsys.readouterr().out and not spark.streams.active
