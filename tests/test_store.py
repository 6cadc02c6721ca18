"""Tests for the snapshot store: reruns, late data, interrupted runs and schema drift. Invalid payloads are synthetic."""

from __future__ import annotations

import gzip
import json

import pytest

from pitchledger.ingest import jobs
from pitchledger.ingest.captures import check_payloads
from pitchledger.ingest.jobs import (
    backfill_store,
    capture_snapshots,
    ingest_table,
    replay_archive,
    write_tables,
)
from pitchledger.ingest.store import SnapshotStore
from pitchledger.ingest.tables import FIXTURES, PICKS, PLAYERS, TEAMS, TRANSFERS
from tests.support import assert_rows, bootstrap, capture, get_file_mtimes, day, table


@pytest.fixture
def store(spark, tmp_path):
    return SnapshotStore(spark, str(tmp_path / "store"))


def write(store, daily_table, *captures):
    write_tables(
        check_payloads(table(store.spark, "feed_payloads", captures)),
        store,
        [daily_table],
    )
    return store.folders(daily_table.name).read()


def test_rerun_overwrites_only_matching_league_and_day(store):
    write(
        store,
        FIXTURES,
        capture("fixtures", [{"id": 1}], day=1),
        capture("fixtures", [{"id": 2}, {"id": 3}], day=2),
        capture("fixtures", [{"id": 4}], day=2, league=2),
    )
    first_day_mtimes = get_file_mtimes(f"{store.root}/fixtures/snapshot_date={day(1)}")
    stored = write(store, FIXTURES, capture("fixtures", [{"id": 5}], day=2, hour=9))
    assert_rows(
        stored.select("league_id", "snapshot_date", "id"),
        [(1, day(1), 1), (1, day(2), 5), (2, day(2), 4)],
    )
    assert (
        first_day_mtimes
        == get_file_mtimes(f"{store.root}/fixtures/snapshot_date={day(1)}")
        != {}
    )


def test_new_league_is_appended_without_rewriting_partition(store):
    write(
        store,
        FIXTURES,
        capture("fixtures", [{"id": 1}], day=1),
        capture("fixtures", [{"id": 2}], day=2),
    )
    first_day_mtimes = get_file_mtimes(f"{store.root}/fixtures/snapshot_date={day(1)}")
    rerun = capture("fixtures", [{"id": 4}], day=2, hour=9)
    assert_rows(
        write(
            store, FIXTURES, capture("fixtures", [{"id": 3}], league=2), rerun
        ).select("id"),
        [(1,), (3,), (4,)],
    )
    assert (
        first_day_mtimes.items()
        < get_file_mtimes(f"{store.root}/fixtures/snapshot_date={day(1)}").items()
    )


def test_empty_fixture_list_clears_day_and_stale_capture_is_ignored(store):
    write(store, FIXTURES, capture("fixtures", [{"id": 1}], hour=6))
    assert write(store, FIXTURES, capture("fixtures", [], hour=9)).count() == 0
    assert write(store, FIXTURES, capture("fixtures", [{"id": 2}], hour=7)).count() == 0


def test_empty_transfer_log_preserves_earlier_capture(store):
    write(store, TRANSFERS, capture("transfers", [{"event": 1}], entry="9"))
    stored = write(
        store,
        TRANSFERS,
        capture("transfers", [], hour=9, entry="9"),
        capture("transfers", None, 2, entry="9"),
    )
    assert_rows(stored.select("entry_id", "event"), [("9", 1)])
    assert store.folders(TRANSFERS.name).stored_partitions() == [str(day(1))]


def test_incremental_and_batch_loads_match_under_schema_drift(spark, store, tmp_path):
    captures = [
        capture(
            "bootstrap",
            bootstrap({}, teams=[{"id": 1, "badge": None, "rating": 1}]),
            day=1,
        ),
        capture(
            "bootstrap",
            bootstrap({}, teams=[{"id": 1, "badge": 7, "rating": 1.5}]),
            day=2,
        ),
        capture(
            "bootstrap",
            bootstrap({}, teams=[{"id": 2, "badge": "x", "ground": {"seats": 9}}]),
            day=2,
            league=2,
        ),
    ]
    for capture_row in captures:
        incremental = write(store, TEAMS, capture_row)
    batch = write(SnapshotStore(spark, str(tmp_path / "batch")), TEAMS, *captures)
    columns = ("id", "badge", "rating", "`ground.seats`")
    for stored in (incremental, batch):
        assert_rows(
            stored.select(*columns),
            [(1, None, 1.0, None), (1, "7", 1.5, None), (2, "x", None, 9)],
        )


def test_interrupted_run_resumes_and_rerun_is_idempotent(spark, store, monkeypatch):
    valid_captures = [
        capture("bootstrap", bootstrap({"id": 1})),
        capture("fixtures", [{"id": 1}]),
    ]
    payloads = table(
        spark,
        "feed_payloads",
        valid_captures + [capture("entry", '{"id', entry="9")] * 2,
    )
    original_merge = SnapshotStore.merge

    def merge_all_but_fixtures(self, daily_table, captures):
        if daily_table is FIXTURES:
            raise InterruptedError
        original_merge(self, daily_table, captures)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(SnapshotStore, "merge", merge_all_but_fixtures)
        capture_snapshots(payloads, store.root)
    player_mtimes = get_file_mtimes(f"{store.root}/player_daily")

    for _ in range(2):
        counts = capture_snapshots(payloads, store.root).row_counts()
        assert_rows(
            counts,
            [
                (name, day(1), 1)
                for name in ("player_daily", "teams_daily", "events_daily", "fixtures")
            ],
        )
        assert_rows(
            store.quarantine.read().select("feed", "payload", "reason"),
            [("entry", '{"id', "malformed")],
        )
        assert store.archive.read().count() == 1
    assert player_mtimes == get_file_mtimes(f"{store.root}/player_daily") != {}


def test_archive_keeps_latest_valid_payload_verbatim(spark, store):
    def archive(*captures):
        store.archive_bootstraps(
            check_payloads(table(spark, "feed_payloads", captures))
        )

    latest_valid_payload = '{\n "note": "é \\u00e9"\n}'
    archive(capture("bootstrap", "[1]", hour=6), capture("bootstrap", "[2]", league=2))
    archive(
        capture("bootstrap", latest_valid_payload, hour=8),
        capture("bootstrap", '{"cut', hour=9),
    )
    archive(capture("bootstrap", "[3]", hour=7))
    records = [
        json.loads(line)
        for path in get_file_mtimes(store.archive.path)
        for line in gzip.open(path, "rt", encoding="utf-8")
    ]
    assert {record["league_id"]: record["payload"] for record in records} == {
        1: latest_valid_payload,
        2: "[2]",
    }
    assert len(records) == 2


def test_archive_replay_matches_direct_ingest(spark, store, tmp_path):
    captures = [
        capture(
            "bootstrap",
            bootstrap({"id": 1, "team": 1, "form": "1.5", "shirt": 4}),
            day=1,
        ),
        capture(
            "bootstrap",
            bootstrap(
                {"id": 1, "form": 2.5, "shirt": "No. 4", "scouting": {"foot": "left"}}
            ),
            day=2,
        ),
    ]
    capture_snapshots(table(spark, "feed_payloads", captures), store.root, [PLAYERS])
    target = SnapshotStore(spark, str(tmp_path / "replayed"))
    replay_archive(store, target, [PLAYERS])
    assert_rows(target.folders(PLAYERS.name).read(), store.folders(PLAYERS.name).read())


def test_capture_overwrites_backfilled_rows_with_null_league(spark, store):
    historical = table(
        spark,
        "transfer_snapshots",
        [{"entry_id": "8", "event": 1}, {"entry_id": "9", "event": 1}],
    )
    backfill_store({"transfer_snapshots": historical}, store)
    stored = write(
        store,
        TRANSFERS,
        capture("transfers", [{"event": 2}], hour=1, league=4, entry="9"),
    )
    assert_rows(
        stored.select("league_id", "entry_id", "event"), [(None, "8", 1), (4, "9", 2)]
    )


def test_incremental_and_batch_loads_match_for_mixed_object_and_scalar_field(
    spark, store, tmp_path
):
    values = [{"foot": "left", "build": {"cm": 180}}, "none", {"build": 3}]
    captures = [
        capture("fixtures", [{"id": n, "scouting": value}], day=n)
        for n, value in enumerate(values, 1)
    ]
    for capture_row in captures:
        incremental = write(store, FIXTURES, capture_row)
    batch = write(SnapshotStore(spark, str(tmp_path / "batch")), FIXTURES, *captures)
    assert dict(incremental.dtypes) == dict(batch.dtypes)
    for stored in (incremental, batch):
        assert_rows(
            stored.select(
                "id",
                "scouting",
                "`scouting.foot`",
                "`scouting.build`",
                "`scouting.build.cm`",
            ),
            [
                (1, None, "left", None, 180),
                (2, "none", None, None, None),
                (3, None, None, 3, None),
            ],
        )


def test_replay_into_live_store_does_not_overwrite_valid_rows(spark, store):
    captures = [
        capture("bootstrap", bootstrap({"id": league}), league=league)
        for league in (1, 2, 3)
    ]
    incomplete_payloads = {
        1: {},
        3: {"elements": [{"id": 33}]},
        4: {"elements": [{"id": 44}]},
    }
    captures += [
        capture("bootstrap", body, hour=9, league=league)
        for league, body in incomplete_payloads.items()
    ]
    capture_snapshots(table(spark, "feed_payloads", captures), store.root, [PLAYERS])
    replay_archive(store, store, [PLAYERS])
    assert_rows(
        store.folders(PLAYERS.name).read().select("id"), [(1,), (2,), (3,), (44,)]
    )
    complete_capture = capture("bootstrap", bootstrap({"id": 4}), league=4)
    assert_rows(
        write(store, PLAYERS, complete_capture).select("id"), [(1,), (2,), (3,), (4,)]
    )


def test_backfill_preserves_other_leagues_and_subsequent_capture_is_applied(
    spark, store
):
    payloads = table(
        spark,
        "feed_payloads",
        [capture("fixtures", [{"id": n}], league=n) for n in (1, 2)],
    )
    capture_snapshots(payloads, store.root, [FIXTURES])
    backfill_store(
        {"fixture_snapshots": table(spark, "fixture_snapshots", [{"id": 9}])}, store
    )
    assert_rows(store.folders(FIXTURES.name).read().select("id"), [(2,), (9,)])
    capture_snapshots(payloads, store.root, [FIXTURES])
    assert_rows(store.folders(FIXTURES.name).read().select("id"), [(1,), (2,)])


def test_parses_only_new_payloads_for_requested_days_and_joins_picks_to_bootstrap(
    spark, store, monkeypatch
):
    parsed = []

    def check_payloads_spy(payloads):
        parsed.extend(payloads.selectExpr("feed || ' ' || league_id").collect())
        return check_payloads(payloads)

    def run(captures, days=None):
        parsed.clear()
        capture_snapshots(
            table(spark, "feed_payloads", captures), store.root, days=days
        )
        return sorted(row[0] for row in parsed)

    monkeypatch.setattr(jobs, "check_payloads", check_payloads_spy)
    bootstraps = [capture("bootstrap", bootstrap({}), day=n, league=n) for n in (1, 2)]
    picks = [
        capture("picks", {"picks": [{"element": n}]}, day=n, league=n, entry="9")
        for n in (1, 2)
    ]
    assert run(bootstraps, days=[day(1)]) == ["bootstrap 1"]
    assert run(bootstraps[:1] + picks) == ["picks 1", "picks 2"]
    assert run(bootstraps + picks) == ["bootstrap 2", "picks 2"]
    assert run(bootstraps + picks) == []
    assert_rows(
        store.folders(PICKS.name).read().select("element", "event"), [(1, 3), (2, 3)]
    )


def test_picks_only_ingest_resolves_gameweek_from_bootstrap(spark, store):
    captures = [
        capture("bootstrap", bootstrap({})),
        capture("picks", {"picks": [{"element": 1}]}, entry="9"),
    ]
    ingest_table(table(spark, "feed_payloads", captures), store, PICKS)
    assert_rows(store.folders(PICKS.name).read().select("element", "event"), [(1, 3)])
