from __future__ import annotations

from pitchledger.plans.player_dimension import PlayerDimension
from pitchledger.plans.seasons import SeasonTables
from pitchledger.plans.trend_table import TrendTable
from tests.support import assert_rows, get_file_mtimes, day, iso_timestamp, table


def make_price_snapshots(spark, *days):
    rows = [
        {
            "id": player_id,
            "day": day_number,
            "now_cost": 40 + day_number,
            "selected_by_percent": str(day_number**2),
        }
        for day_number in days
        for player_id in (1, 2)
    ]
    return table(spark, "player_snapshots", rows)


def make_name_snapshots(spark, names_by_day):
    return table(
        spark,
        "player_snapshots",
        [
            {"id": 1, "day": day_number, "web_name": name}
            for day_number, name in names_by_day.items()
        ],
    )


def test_late_arriving_snapshot_updates_only_rows_with_affected_lags(spark, tmp_path):
    merged = TrendTable(spark, str(tmp_path / "merged"))
    rebuilt = TrendTable(spark, str(tmp_path / "rebuilt"))
    rebuilt.absorb(make_price_snapshots(spark, *range(1, 13)))
    merged.absorb(make_price_snapshots(spark, 1, 2, *range(4, 13)))
    mtimes_before = get_file_mtimes(tmp_path / "merged")

    changes_df = (
        merged.merge(make_price_snapshots(spark, 3))
        .select("snapshot_date", "action")
        .distinct()
    )
    assert_rows(
        changes_df,
        [
            (day(3), "inserted"),
            *((day(day_number), "updated") for day_number in (4, 5, 6, 8, 9, 10)),
        ],
    )
    assert_rows(merged.read(), rebuilt.read())
    mtimes_after = get_file_mtimes(tmp_path / "merged")
    assert len(mtimes_before.items() & mtimes_after.items()) == len((1, 2, 7, 11, 12))

    assert merged.merge(make_price_snapshots(spark, 3)).count() == 0
    assert get_file_mtimes(tmp_path / "merged") == mtimes_after


def test_merge_after_long_history_matches_rebuild_for_active_returning_and_new_players(
    spark, tmp_path
):
    def make_snapshots(days_by_player):
        rows = [
            {
                "id": player_id,
                "day": day_number,
                "now_cost": 40 + day_number,
                "selected_by_percent": str(day_number**2),
            }
            for player_id, days in days_by_player.items()
            for day_number in days
        ]
        return table(spark, "player_snapshots", rows)

    history_df = make_snapshots(
        {1: range(1, 25), 2: range(2, 11), 3: range(1, 25, 3), 5: range(1, 25)}
    )
    incoming_df = make_snapshots({1: [25], 2: [25], 3: [23, 25], 4: [25]})
    merged = TrendTable(spark, str(tmp_path / "merged"))
    rebuilt = TrendTable(spark, str(tmp_path / "rebuilt"))
    merged.absorb(history_df)
    assert_rows(merged.merge(incoming_df).select("action"), [("inserted",)] * 5)
    rebuilt.absorb(history_df.union(incoming_df))
    assert_rows(merged.read(), rebuilt.read())


def test_correcting_first_snapshot_recomputes_price_change_since_start(spark, tmp_path):
    trends = TrendTable(spark, str(tmp_path))
    trends.absorb(make_price_snapshots(spark, 1, 2))
    trends.absorb(
        table(spark, "player_snapshots", [{"id": 1, "day": 1, "now_cost": None}])
    )
    assert_rows(
        trends.read().select("player_id", "price_chg_since_start"),
        [(1, None), (1, None), (2, 0.0), (2, 0.1)],
    )


def test_merging_newer_snapshots_extends_and_closes_scd2_versions(spark, tmp_path):
    dimension = PlayerDimension(spark, str(tmp_path))
    for names_by_day in [
        {1: "Cole", 2: None},
        {4: None},
        {4: None, 40: "Cole", 41: "Cole"},
        {41: "Cole"},
    ]:
        dimension.merge(make_name_snapshots(spark, names_by_day))
    assert_rows(
        dimension.read().select(
            "version", "web_name", "valid_from", "valid_to", "n_snapshots"
        ),
        [
            (1, "Cole", day(1), day(2), 1),
            (2, None, day(2), day(40), 2),
            (3, "Cole", day(40), None, 2),
        ],
    )

    dimension.rebuild(make_name_snapshots(spark, {1: "Cole", 2: "Cole"}))
    assert_rows(
        dimension.read().select("version", "valid_to", "n_snapshots"), [(1, None, 2)]
    )


def test_late_arriving_snapshots_split_extend_and_renumber_scd2_versions(
    spark, tmp_path
):
    dimension = PlayerDimension(spark, str(tmp_path))
    dimension.rebuild(make_name_snapshots(spark, {5: "A", 10: "B", 70: "B", 100: "C"}))
    january_mtimes = get_file_mtimes(tmp_path / "closed_in=2024-01")
    for names_by_day in [{40: "X"}, {40: "ignored", 90: "C"}]:
        dimension.merge(make_name_snapshots(spark, names_by_day))
    assert get_file_mtimes(tmp_path / "closed_in=2024-01") == january_mtimes != {}

    dimension.merge(make_name_snapshots(spark, {1: None}))
    expected_versions = [
        (None, 1, 1),
        ("A", 5, 1),
        ("B", 10, 1),
        ("X", 40, 1),
        ("B", 70, 1),
        ("C", 90, 2),
    ]
    assert_rows(
        dimension.read().select("version", "web_name", "valid_from", "n_snapshots"),
        [
            (version, name, day(start), n_snapshots)
            for version, (name, start, n_snapshots) in enumerate(expected_versions, 1)
        ],
    )


def test_new_season_resets_history_without_rewriting_previous_seasons(spark, tmp_path):
    gameweek_rows = [
        {"id": 1, "day": day_number, "deadline_time": iso_timestamp(day_number + 9)}
        for day_number in (200, 560)
    ]
    gameweeks = table(spark, "gameweek_snapshots", gameweek_rows)
    seasons = SeasonTables(spark, str(tmp_path))
    seasons.load(make_price_snapshots(spark, 199, 200, 559), gameweeks)
    mtimes_before = get_file_mtimes(tmp_path)
    seasons.load(make_price_snapshots(spark, 560), gameweeks)
    assert mtimes_before.items() < get_file_mtimes(tmp_path).items()
    assert_rows(
        seasons.read()
        .filter("player_id = 1")
        .select("season", "price_chg_1d", "version", "valid_from"),
        [
            (None, None, 1, day(199)),
            (2024, None, 1, day(200)),
            (2024, 35.9, 1, day(200)),
            (2025, None, 1, day(560)),
        ],
    )
