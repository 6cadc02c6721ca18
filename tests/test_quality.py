from __future__ import annotations

import json
from collections import defaultdict

import pytest

from pitchledger.quality.field_catalog import build_field_catalog
from pitchledger.quality.loads import snapshot_freshness
from pitchledger.quality.names import roster_spelling_check
from pitchledger.sources.tables import read_table
from tests.support import (
    assert_rows,
    capture,
    day,
    run_duckdb,
    collect_sorted_rows,
    table,
)

JSON_TYPES = {
    list: "array",
    bool: "boolean",
    int: "number",
    float: "number",
    str: "string",
}
RECORD_SET_KEYS = {
    "bootstrap": {"elements": "elements", "teams": "teams", "events": "events"},
    "history": {"history": "current"},
    "picks": {"picks": "picks"},
}


def record_sets(feed, document):
    if feed in ("fixtures", "transfers", "entry"):
        return {feed: [document] if feed == "entry" else document}
    return (
        {name: document.get(key) for name, key in RECORD_SET_KEYS.get(feed, {}).items()}
        if isinstance(document, dict)
        else {}
    )


def iter_leaf_fields(record, prefix=""):
    for name, value in record.items() if isinstance(record, dict) else ():
        yield from (
            iter_leaf_fields(value, f"{prefix}{name}.")
            if isinstance(value, dict)
            else [(prefix + name, value)]
        )


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_field_catalog_matches_reference_implementation(spark, request, folder):
    folder = request.getfixturevalue(folder)
    occurrences_by_field = defaultdict(list)
    valid_payloads = run_duckdb(
        folder, "SELECT DISTINCT * FROM feed_payloads WHERE json_valid(payload)"
    )
    for feed, captured_at, _, _, payload in collect_sorted_rows(valid_payloads):
        for name, records in record_sets(feed, json.loads(payload)).items():
            for record in records if isinstance(records, list) else ():
                for path, value in iter_leaf_fields(record):
                    occurrences_by_field[name, path].append(
                        (captured_at.date(), JSON_TYPES.get(type(value)))
                    )
    expected = []
    for field, occurrences in occurrences_by_field.items():
        days, types = zip(*occurrences)
        expected.append(
            (
                *field,
                len(days),
                types.count(None),
                min(days),
                max(days),
                ",".join(sorted(set(types) - {None})),
            )
        )
    assert_rows(
        build_field_catalog(read_table(spark, folder, "feed_payloads")), expected
    )


def test_field_catalog_handles_deep_nesting_and_is_case_sensitive(spark):
    entry = {
        "a": {"b": {"c": {"d": {"e": {"f": "1"}}}}, "none": {}},
        "A": None,
        "a.b": [{"x": 1}],
    }
    catalog = build_field_catalog(
        table(spark, "feed_payloads", [capture("entry", entry, entry="1")] * 2)
    )
    assert_rows(
        catalog.select("field_path", "n_values", "n_null", "kinds"),
        [("a.b.c.d.e.f", 1, 0, "string"), ("A", 1, 1, ""), ("a.b", 1, 0, "array")],
    )


def test_snapshot_is_fresh_through_next_day(spark):
    players = table(spark, "player_snapshots", [{"day": 2}, {"day": 9}, {"day": 9}])
    expected = [(day(n), 2, day(2), day(9), n < 11) for n in (8, 9, 10, 11)]
    assert_rows(snapshot_freshness(players, [row[0] for row in expected]), expected)


def test_roster_spelling_check_classifies_names_and_suggests_closest_match(spark):
    names = ["Berg", "Berg", "Ávila", "Cole", "Dole", "\U0001d49cb", None]
    players = [
        {"id": player_id, "day": 2, "web_name": name}
        for player_id, name in enumerate(names)
    ] * 2
    players.append({"id": 9, "day": 1, "web_name": "Ekwe"})
    roster = table(
        spark,
        "roster",
        [
            {"web_name": name}
            for name in ["Berg", "Cole", "Cole", "Ekwe", "Avila", "ole", "xb", None]
        ],
    )
    assert_rows(
        roster_spelling_check(table(spark, "player_snapshots", players), roster),
        [
            ("Berg", 2, "ambiguous", None, None),
            ("Cole", 1, "ok", None, None),
            ("Ekwe", 0, "gone", None, None),
            ("Avila", 0, "unknown", "Ávila", 1),
            ("ole", 0, "unknown", "Cole", 1),
            ("xb", 0, "unknown", "\U0001d49cb", 1),
        ],
    )
    unmatched = roster_spelling_check(
        table(spark, "player_snapshots", [{"id": 1}]),
        roster.filter("web_name = 'Berg'"),
    )
    assert_rows(unmatched, [("Berg", 0, "unknown", None, None)])
