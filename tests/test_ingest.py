"""Tests for payload validation and record decoding. The invalid payloads are synthetic."""

from __future__ import annotations

import gzip

import pytest

from pitchledger.ingest import backfill, tables
from pitchledger.ingest.captures import (
    check_payloads,
    current_next_gameweek,
    get_daily_captures,
)
from pitchledger.ingest.queries import replay_raw_archive
from pitchledger.sources.landing import land_payloads, read_landed, read_response_files
from tests.support import (
    add_input_file,
    assert_rows,
    bootstrap,
    capture,
    day,
    make_df,
    instant,
    table,
)


def decode_captures(spark, daily_table, *captures):
    checked = check_payloads(table(spark, "feed_payloads", captures))
    return daily_table.rows(get_daily_captures(checked, daily_table.feed))


def test_check_payloads_assigns_first_matching_status(spark):
    malformed = [
        "",
        "[1",
        "[1] x",
        "[1]]",
        "[1],[2]",
        "[1],0] x",
        "{'a': 1}",
        "[NaN]",
        "[01]",
        "[1,]",
        "<html>",
    ]
    cases = [
        ("transfers", None, "missing", 0),
        *(("transfers", text, "malformed", 0) for text in malformed),
        ("transfers", ' [\n{"a": "\\u00e9"}, {}\n] ', "ok", 2),
        ("transfers", '{"0": 1}', "empty", 0),
        ("transfers", "null", "empty", 0),
        (
            "bootstrap",
            '{"teams": {}, "element_types": [], "elements": [{}]}',
            "incomplete",
            0,
        ),
        ("bootstrap", '{"teams": [], "element_types": [], "elements": []}', "empty", 0),
        ("entry", "{}", "empty", 0),
        ("entry", "[{}]", "empty", 0),
        ("entry", '{"a": 1, "a": 2}', "ok", 1),
        ("history", '{"current": "[1]", "past": [1]}', "empty", 0),
        ("weather", "[1]", "empty", 0),
    ]
    payloads = table(
        spark, "feed_payloads", [capture(feed, text) for feed, text, *_ in cases]
    )
    assert_rows(
        check_payloads(payloads).select("feed", "payload", "status", "n_records"), cases
    )


def test_players_are_enriched_from_same_capture(spark):
    teams = [
        {"id": 1, "name": "Old"},
        {"name": "Nameless"},
        {"id": 1, "name": "New", "short_name": "NEW"},
    ]
    players = decode_captures(
        spark,
        tables.PLAYERS,
        capture(
            "bootstrap",
            bootstrap({"id": 1, "team": 1, "element_type": 1, "now_cost": 155}),
        ),
        capture(
            "bootstrap",
            bootstrap(
                {"id": 1, "team": 1},
                {"id": 2, "team": 9},
                {"id": 3},
                teams=teams,
                events=[],
            ),
            2,
        ),
    )
    assert_rows(
        players.select(
            "snapshot_date",
            "id",
            "team_name",
            "team_short",
            "position",
            "price_m",
            "current_gw",
        ),
        [
            (day(1), 1, "Northport", "NOR", "GK", 15.5, 3),
            (day(2), 1, "New", "NEW", None, None, None),
            (day(2), 2, None, None, None, None, None),
            (day(2), 3, None, None, None, None, None),
        ],
    )


def test_missing_counter_defaults_to_zero_but_explicit_null_propagates(spark):
    player = {"id": 1, "transfers_in_event": 5}
    players = decode_captures(
        spark,
        tables.PLAYERS,
        capture("bootstrap", bootstrap(player), league=1),
        capture(
            "bootstrap",
            bootstrap(player, {"id": 2, "transfers_out_event": None}),
            league=2,
        ),
    )
    assert_rows(
        players.select("league_id", "id", "net_transfers_event"),
        [(1, 1, 5), (2, 1, None), (2, 2, None)],
    )


def test_type_mismatch_nulls_only_affected_field(spark):
    matches = [
        {
            "id": 1,
            "event": "soon",
            "home": 1.5,
            "away": True,
            "finished": "yes",
            "score": 3,
            "stats": "none",
        },
        {
            "id": 2,
            "event": 4,
            "finished": True,
            "score": {"home": [], "away": 2},
            "stats": [{"name": "a", "value": "x"}, 7],
        },
        "not a record",
    ]
    rows = decode_captures(spark, tables.FIXTURES, capture("fixtures", matches))
    assert_rows(
        rows.select(
            "id",
            "event",
            "home",
            "away",
            "finished",
            "`score.home`",
            "`score.away`",
            "stats",
        ),
        [
            (1, *[None] * 7),
            (2, 4, None, None, True, None, 2, [("a", None), None]),
            (None,) * 8,
        ],
    )


def test_undeclared_fields_are_preserved_at_any_depth(spark):
    first = {
        "a": {"b": {"c": 1}},
        "d": [1, 2],
        "e": {},
        "mixed": 1,
        "ratio": 1,
        "odd'\\ `OBJECT<": [{}],
        "never": None,
    }
    second = {"mixed": "one", "ratio": 0.5, "list": [{"x": 1}, {"y": "z"}]}
    rows = decode_captures(
        spark,
        tables.ENTRIES,
        capture("entry", first, entry="1"),
        capture("entry", second, entry="2"),
    )
    assert "e" not in rows.columns
    assert_rows(
        rows.select(
            "`a.b.c`", "d", "mixed", "ratio", "`odd'\\ ``OBJECT<`", "never", "list"
        ),
        [
            (1, [1, 2], "1", 1.0, ["{}"], None, None),
            (None, None, "one", 0.5, None, None, [(1, None), (None, "z")]),
        ],
    )


def test_scalar_in_declared_struct_column_does_not_drop_nested_fields(spark):
    profiles = [{"segment": "keen", "since": 2019}, "private"]
    captures = [
        capture("entry", {"profile": profile}, entry=str(entry_id))
        for entry_id, profile in enumerate(profiles)
    ]
    rows = decode_captures(spark, tables.ENTRIES, *captures)
    assert_rows(
        rows.select("`profile.segment`", "`profile.since`"),
        [("keen", 2019), (None, None)],
    )


def test_replay_recovers_fields_with_type_drift(spark, tmp_path):
    players = [
        {
            "id": 1,
            "shirt": 4,
            "age": 20,
            "scouting": {"foot": "left", "build": {"height_cm": 180}},
        },
        {"id": 2, "shirt": "No. 4", "age": "old", "scouting": "none"},
        {"id": 3, "age": 20.5, "scouting": {"build": {"height_cm": "tall"}}},
    ]
    add_input_file(
        tmp_path, "feed_payloads", [capture("bootstrap", {"elements": players})]
    )
    assert_rows(
        replay_raw_archive(spark, str(tmp_path)).drop(
            "league_id", "snapshot_date", "web_name", "price_m"
        ),
        [
            (1, "4", 20.0, "left", 180),
            (2, "No. 4", None, None, None),
            (3, None, 20.5, None, None),
        ],
    )


def test_replay_preserves_format_of_mixed_integer_and_decimal_shirt_numbers(
    spark, tmp_path
):
    add_input_file(
        tmp_path,
        "feed_payloads",
        [capture("bootstrap", {"elements": [{"shirt": 4}, {"shirt": 7.5}]})],
    )
    assert_rows(
        replay_raw_archive(spark, str(tmp_path)).select("shirt"), [("4",), ("7.5",)]
    )


def test_colliding_field_names_get_numeric_suffix(spark):
    record = {"event": 1, "Event": 2, "entry_id": 77, "element_in_m": "x", "": 3}
    rows = decode_captures(
        spark, tables.TRANSFERS, capture("transfers", [record], entry="9")
    )
    assert_rows(
        rows.select(
            "entry_id", "entry_id_2", "event", "Event_2", "element_in_m_2", "_2"
        ),
        [("9", 77, 1, 2, "x", 3)],
    )


def test_first_flagged_gameweek_in_array_order_is_selected(spark):
    events = [
        {"id": 5, "is_current": None},
        {"id": 3, "is_current": True},
        {"id": 2, "is_current": True, "is_next": True},
    ]
    payloads = [
        capture("bootstrap", bootstrap({}, events=events)),
        capture("bootstrap", bootstrap({}, events=None), 2),
    ]
    assert_rows(
        current_next_gameweek(table(spark, "feed_payloads", payloads)),
        [(1, day(1), 3, 2), (1, day(2), None, None)],
    )


def test_picks_without_gameweek_do_not_overwrite_earlier_picks(spark):
    picks = decode_captures(
        spark,
        tables.PICKS,
        capture("bootstrap", bootstrap({}), hour=6),
        capture(
            "picks",
            {"active_chip": "wildcard", "picks": [{"element": 1}]},
            hour=6,
            entry="9",
        ),
        capture("bootstrap", bootstrap({}, events=[]), hour=9),
        capture("picks", {"picks": [{"element": 2}]}, hour=9, entry="9"),
    )
    assert_rows(
        picks.select("entry_id", "snapshot_ts", "event", "active_chip", "element"),
        [("9", instant(1), 3, "wildcard", 1)],
    )


def test_derivations_skip_missing_columns(spark):
    players = make_df(
        spark,
        "form string, now_cost bigint, transfers_in_event bigint",
        [("1.5", 41, 7)],
    )
    derived = backfill.add_net_transfers(tables.PLAYERS.with_units(players))
    assert derived.columns == [*players.columns, "price_m", "net_transfers_event"]
    assert_rows(derived, [(1.5, 41, 7, 4.1, 7)])


def test_landed_payloads_round_trip(spark, tmp_path):
    texts = ['{\r\n"a": "é\\u00e9\u2028"}', "", None, "\x00<html>"]
    payloads = table(
        spark,
        "feed_payloads",
        [capture("entry", text, n, 23.999999) for n, text in enumerate(texts, 1)],
    )
    land_payloads(payloads, str(tmp_path))
    assert_rows(read_landed(spark, str(tmp_path)), payloads)
    assert read_landed(spark, str(tmp_path), [str(day(2))]).count() == 1


def test_response_file_metadata_is_parsed_from_path(spark, tmp_path):
    run_dir = tmp_path / "4" / "20240102T060000Z"
    run_dir.mkdir(parents=True)
    (run_dir / "fixtures.json").write_text("[\n]")
    (run_dir / "picks-17.json.gz").write_bytes(gzip.compress(b"{}"))
    assert_rows(
        read_response_files(spark, str(tmp_path)),
        [
            ("fixtures", instant(2), 4, None, "[\n]"),
            ("picks", instant(2), 4, "17", "{}"),
        ],
    )
    (tmp_path / "stray.json").write_text("{}")
    with pytest.raises(Exception, match="Not a response file"):
        read_response_files(spark, str(tmp_path)).collect()
