"""Tests that streaming results are independent of arrival order, micro-batch boundaries, redeliveries and restarts."""

from __future__ import annotations

from random import Random

import pytest
from pitchledger.sources.keyed import MergeOnReadTable
from pitchledger.sources.tables import stream_table
from pitchledger.streaming.captures import LivePicks, LivePlayers
from pitchledger.streaming.players import LivePlayerState, LiveRosterAlerts, LiveTrends
from pitchledger.streaming.transfers import (
    LiveLedger,
    LiveTransferWindows,
    LiveTransferSessions,
)
from tests.support import (
    add_input_file,
    assert_rows,
    bootstrap,
    capture,
    get_file_mtimes,
    day,
    make_df,
    instant,
    iso_timestamp,
    table,
)

STREAMS = {
    "stream_ingest_players": (LivePlayers, "feed_payloads"),
    "stream_ingest_picks": (LivePicks, "feed_payloads"),
    "stream_latest_player_state": (LivePlayerState, "player_snapshots"),
    "stream_player_trends": (LiveTrends, "player_snapshots"),
    "stream_roster_alerts": (LiveRosterAlerts, "player_snapshots", "roster"),
    "stream_new_transfers": (LiveLedger, "transfer_snapshots"),
    "stream_transfer_windows": (LiveTransferWindows, "transfer_snapshots"),
    "stream_transfer_sessions": (LiveTransferSessions, "transfer_snapshots"),
}


def fail_after_write(write):
    def write_then_fail(*args, **kwargs):
        write(*args, **kwargs)
        raise InterruptedError("stopped for the test")

    return write_then_fail


def test_running_stream_picks_up_new_files(spark, tmp_path):
    add_input_file(tmp_path, "player_snapshots", [{"id": 1, "day": 2, "status": None}])
    sink = LivePlayerState(spark, str(tmp_path / "live"))
    query = sink.follow(
        stream_table(spark, str(tmp_path), "player_snapshots"), every="1 second"
    )
    try:
        query.processAllAvailable()
        add_input_file(
            tmp_path, "player_snapshots", [{"id": 1, "day": 1, "status": "a"}]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        sink.read().select("first_seen", "last_seen", "status"),
        [(day(1), day(2), None)],
    )


def absorb(sink, source, *rows):
    sink.absorb(sink.prepare(table(sink.spark, source, rows)))
    return sink.read()


def test_picks_are_buffered_until_bootstrap_arrives_and_appended_once(spark, tmp_path):
    sink = LivePicks(spark, str(tmp_path))
    picks = capture("picks", {"picks": [{"element": 7}, {"element": 7}]}, entry="9")
    assert absorb(sink, "feed_payloads", picks).count() == 0
    for incoming in (capture("bootstrap", bootstrap({})), picks):
        assert_rows(
            absorb(sink, "feed_payloads", incoming).select(
                "entry_id", "event", "element"
            ),
            [("9", 3, 7)] * 2,
        )
    assert spark.read.parquet(f"{tmp_path}/waiting").count() == 0


def test_late_transfer_merges_two_sessions(spark, tmp_path):
    def make_transfer(hour):
        return {"entry_id": "9", "element_in": 1, "time": iso_timestamp(1, hour)}

    sink = LiveTransferSessions(spark, str(tmp_path))
    assert (
        absorb(sink, "transfer_snapshots", make_transfer(6), make_transfer(7)).count()
        == 2
    )
    assert_rows(
        absorb(sink, "transfer_snapshots", make_transfer(6.5)),
        [("9", instant(1, 6), instant(1, 7), 3, 1)],
    )


def test_late_snapshot_moves_alert_to_earlier_date(spark, tmp_path):
    def make_snapshot(day_num, status):
        return {"id": 1, "day": day_num, "web_name": "Berg", "status": status}

    sink = LiveRosterAlerts(
        spark, str(tmp_path), table(spark, "roster", [{"web_name": "Berg"}])
    )
    absorb(sink, "player_snapshots", make_snapshot(1, "a"), make_snapshot(3, "i"))
    assert_rows(
        absorb(sink, "player_snapshots", make_snapshot(2, "i")),
        [(1, day(2), "status", "Berg", "a", "i")],
    )


@pytest.mark.parametrize(
    "name",
    [
        "stream_latest_player_state",
        "stream_roster_alerts",
        "stream_new_transfers",
        "stream_transfer_sessions",
    ],
)
def test_micro_batch_writes_only_changed_rows(spark, tmp_path, name):
    def make_row(key, day_num):
        return dict(
            id=key,
            entry_id=str(key),
            day=day_num,
            web_name="A",
            now_cost=day_num,
            time=iso_timestamp(day_num),
        )

    sink_cls, source, *static_tables = STREAMS[name]
    sink = sink_cls(
        spark,
        str(tmp_path),
        *(
            table(spark, table_name, [{"web_name": "A"}])
            for table_name in static_tables
        ),
    )
    absorb(sink, source, *(make_row(key, 1) for key in range(200)))
    mtimes_before = get_file_mtimes(tmp_path)
    absorb(sink, source, *(make_row(key, 1) for key in range(40)))
    assert get_file_mtimes(tmp_path) == mtimes_before

    absorb(sink, source, make_row(0, 2), make_row(1, 1))
    assert mtimes_before.items() < get_file_mtimes(tmp_path).items()
    assert (
        spark.read.parquet(
            *(get_file_mtimes(tmp_path).keys() - mtimes_before.keys())
        ).count()
        <= 2
    )


def test_upserts_are_compacted_periodically(spark, tmp_path):
    schema = "key bigint, value string"
    target = MergeOnReadTable(spark, str(tmp_path), schema, ["key"], compact_every=2)
    expected = {}
    for changes, n_stored in [
        ({1: "a", None: "a"}, 2),
        ({None: None}, 3),
        ({1: "b", 2: "b"}, 3),
        ({1: "a"}, 4),
    ]:
        target.upsert(make_df(spark, schema, changes.items()))
        expected |= changes
        assert_rows(target.read(), expected.items())
        assert spark.read.parquet(str(tmp_path)).count() == n_stored
