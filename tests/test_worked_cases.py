"""Tests for the analytics queries using small inputs with hand-calculated expected results."""

from __future__ import annotations

from random import Random

import pytest

from pitchledger.analytics import queries
from pitchledger.analytics.squads import affordable_replacements, get_latest_squads
from tests.support import (
    add_input_file,
    assert_rows,
    day,
    make_df,
    instant,
    iso_timestamp,
    make_squad_picks,
    table,
)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **tables):
        for name, rows in tables.items():
            add_input_file(tmp_path, f"{name}_snapshots", rows)
        return query(spark, str(tmp_path))

    return run_query


def make_transfer(player_in, player_out, time=None, **overrides):
    return {
        "entry_id": "9",
        "day": 20,
        "element_in": player_in,
        "element_out": player_out,
        "time": time,
        **overrides,
    }


def test_transfer_payoff_uses_following_two_week_window(run):
    points_by_player = {1: {1: 10, 16: 25, 17: 99}, 2: {1: 7, 10: 11}}
    players = [
        {
            "id": player_id,
            "day": day_num,
            "total_points": total,
            "selected_by_percent": f"{day_num}.5",
        }
        for player_id, totals in points_by_player.items()
        for day_num, total in totals.items()
    ]
    assert_rows(
        run(
            queries.transfer_payoff,
            transfer=[
                make_transfer(1, 2, iso_timestamp(2)),
                make_transfer(2, 3, iso_timestamp(10)),
            ],
            player=players,
        ),
        [
            ("9", instant(2), 1, 2, 1.5, 15, 4, 11, True),
            ("9", instant(10), 2, 3, 10.5, 0, None, None, False),
        ],
    )


def test_holding_period_ends_at_first_sale_strictly_after_purchase(run):
    transfers = [
        make_transfer(1, 7, iso_timestamp(1), element_in_cost=50),
        make_transfer(None, 1, iso_timestamp(1), element_out_cost=99),
        make_transfer(2, 1, iso_timestamp(2), element_out_cost=53),
        make_transfer(3, 2, "soon"),
        make_transfer(4, 2, iso_timestamp(3), day=19),
    ]
    expected = [
        ("9", 1, instant(1), instant(2), 86_400, 0.3),
        ("9", 2, instant(2), None, None, None),
    ]
    assert_rows(run(queries.holding_periods, transfer=transfers), expected)


def test_lineup_points_doubles_captain_and_excludes_bench(run):
    picks = [
        {
            "entry_id": "9",
            "event": 1,
            "slot": slot,
            "element": slot,
            "multiplier": multiplier,
        }
        for slot, multiplier in enumerate([2, 1, 0, 1], 1)
    ]
    scores = [(1, 1, 3), (1, 2, 5), (2, 1, -1), (2, 2, None), (3, 2, 8), (1, 3, 50)]
    result_df = run(
        queries.lineup_points,
        pick=picks,
        player=[
            {"id": player_id, "day": day_num, "event_points": points}
            for player_id, day_num, points in scores
        ],
        gameweek=[
            {"day": day_num, "id": 1 + day_num // 3, "is_current": True}
            for day_num in (1, 2, 3)
        ],
        history=[
            {"entry_id": "9", "event": 1, "day": day_num, "points": 10 + day_num}
            for day_num in (1, 2)
        ],
    )
    assert_rows(result_df, [("9", 1, 9, 10, 8, 1, 12)])


def test_reconciliation_reports_only_mismatches_between_picks_and_transfers(run):
    picks = make_squad_picks({"9": [1, 2, 3]}) + make_squad_picks(
        {"9": [1, 4, 5]}, day=2, event=2
    )
    transfers = [
        make_transfer(6, 2, event=2),
        make_transfer(4, 6, event=2),
        make_transfer(7, None, event=2),
    ]
    expected = [("9", 2, 3, -1, 0), ("9", 2, 5, 1, 0), ("9", 2, 7, 0, 1)]
    assert_rows(
        run(queries.picks_transfers_reconciliation, pick=picks, transfer=transfers),
        expected,
    )


def test_fixture_outlook_counts_blank_and_double_gameweeks(run):
    matches = [
        (3, 1, 2, None),
        (3, 8, 1, False),
        (7, 2, 1, False),
        (8, 1, 2, False),
        (4, 1, 2, True),
    ]
    result_df = run(
        queries.fixture_outlook,
        fixture=[
            dict(zip(("event", "home", "away", "finished"), match), id=fixture_id)
            for fixture_id, match in enumerate(matches)
        ],
        team=[{"id": team, "strength": 2 * team} for team in (1, 2, 3)],
        gameweek=[{"id": 3, "is_next": True}],
    )
    assert_rows(
        result_df, [(1, 3, 1, 3, 1, 4.0), (2, 2, 1, 3, 0, 2.0), (3, 0, 0, 5, 0, None)]
    )


def test_set_piece_changes_are_classified_by_type(run):
    players = [
        {"id": 1, "day": day_num, "penalties_order": order}
        for day_num, order in enumerate([2, 1, 1, 3, None, 2], 1)
    ]
    expected = [
        (day(2), "promoted"),
        (day(4), "demoted"),
        (day(5), "lost"),
        (day(6), "gained"),
    ]
    assert_rows(
        run(queries.set_piece_changes, player=players).select(
            "snapshot_date", "change_type"
        ),
        expected,
    )


def test_transfer_log_revisions_detects_withdrawals_and_corrections(run):
    observations = [(1, 1, 50), (1, 2, 60), (1, 3, 70), (2, 1, 50), (2, 2, 62)]
    transfers = [
        make_transfer(player_id, 9, day=day_num, element_in_cost=cost)
        for day_num, player_id, cost in observations
    ]
    revisions_df = run(queries.transfer_log_revisions, transfer=transfers)
    expected = [(2, day(2), "corrected", 0.2), (3, day(2), "withdrawn", None)]
    assert_rows(
        revisions_df.select("element_in", "revised_on", "revision", "price_in_chg"),
        expected,
    )


def test_chip_usage_compares_points_to_no_chip_baseline(run):
    entries = [("1", "boost", 70), ("2", None, 40), ("3", None, 60), ("4", None, None)]
    rows = [
        {"entry_id": entry, "event": 1, "active_chip": chip, "points": points}
        for entry, chip, points in entries
    ]
    assert_rows(
        run(queries.chip_usage, pick=rows, history=rows),
        [(1, "boost", 1, 70.0, 25.0, 20.0)],
    )


def test_player_match_log_uses_deltas_of_totals_between_matches(run):
    totals = [(1, 1, 0), (3, 1, 90), (4, 2, 90), (6, 2, 135)]
    matches = [
        (iso_timestamp(2), 1, 3),
        (iso_timestamp(4), 3, 2),
        (iso_timestamp(5), 3, 2),
        (iso_timestamp(7), 2, 1),
    ]
    match_log_df = run(
        queries.player_match_log,
        player=[
            {"id": 7, "day": day_num, "team": team, "minutes": minutes}
            for day_num, team, minutes in totals
        ],
        fixture=[
            {
                "id": fixture_id,
                "kickoff_time": kickoff,
                "home": home,
                "away": away,
                "finished": True,
            }
            for fixture_id, (kickoff, home, away) in enumerate(matches)
        ],
    )
    expected = [(0, 3, True, 90), (2, 3, False, 45), (3, 1, True, None)]
    assert_rows(
        match_log_df.select("fixture_id", "opponent", "is_home", "minutes"), expected
    )


def test_roster_entry_is_counted_at_most_once(spark):
    player_rows = [(1, "Berg", 40), (2, "Berg", 60), (3, "Cole", 45), (3, "Cole", 45)]
    players_df = table(
        spark,
        "player_snapshots",
        [
            {"id": player_id, "web_name": name, "now_cost": cost}
            for player_id, name, cost in player_rows
        ],
    )
    name_roster_df = table(
        spark,
        "roster",
        [{"web_name": name, "role": "XI"} for name in ("Berg", "Cole", "Cole", "Col")],
    )
    id_roster_df = make_df(
        spark, "player_id bigint, role string", [(2, "XI"), (3, "XI")]
    )
    columns = ("n_players", "n_ambiguous", "n_unmatched", "worth_m")
    assert_rows(
        get_latest_squads(players_df, name_roster_df).select(*columns), [(1, 1, 1, 4.5)]
    )
    assert_rows(
        get_latest_squads(players_df, id_roster_df).select(*columns), [(2, 0, 0, 10.5)]
    )


def test_affordable_replacements_scales_to_20k_prices_and_budgets(spark):
    rng, size = Random(1), 20_000
    form_scores = [0, *(cost + rng.randint(-300, 300) for cost in range(2, size + 1))]
    players = [
        {
            "id": cost,
            "now_cost": cost,
            "form": str(form),
            "element_type": 1,
            "status": "a",
        }
        for cost, form in enumerate(form_scores, 1)
    ]
    best_idx, expected = 0, []
    for bank in range(size):
        best_idx = bank if form_scores[bank] > form_scores[best_idx] else best_idx
        expected += [(str(bank), best_idx + 1)] * (best_idx > 0)
    replacements_df = affordable_replacements(
        table(
            spark,
            "pick_snapshots",
            make_squad_picks({str(bank): [1] for bank in range(size)}),
        ),
        table(
            spark,
            "history_snapshots",
            [{"entry_id": str(bank), "event": 1, "bank": bank} for bank in range(size)],
        ),
        table(spark, "player_snapshots", players),
    )
    assert_rows(replacements_df.select("entry_id", "replacement_id"), expected)
