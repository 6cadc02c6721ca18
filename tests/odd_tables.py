"""Generate a synthetic season with frequent edge cases: ties, nulls, duplicates, gaps and unknown IDs."""

from __future__ import annotations

import json
from datetime import timedelta, timezone
from pathlib import Path
from random import Random

from pitchledger.sources.tables import NUMERIC_STRING_FIELDS
from tests.support import add_input_file, capture, instant, iso_timestamp

DAYS = (1, 2, 3, 4, 5, 7, 8, 9, 10, 13, 14, 15, 20, 21)
NAMES = ("Berg", "berg", "Berg ", "Ávila", "Ávila", "Cole", "", "\U0001d49c", "￮")
ENTRIES = ("1", "10", "2", "21", "3", "4", "5")
NUMERIC_STRINGS = (
    "0",
    "0.0",
    "-0.0",
    "0.1",
    "0.2",
    "0.3",
    " 0.3 ",
    "1.5",
    "3e-1",
    "4",
    "-1",
    "n/a",
    "NaN",
    "2f",
    "",
)


class _SeasonGenerator(Random):
    def maybe(self, *values: object) -> object:
        return None if self.random() < 0.12 else self.choice(values)

    def some(self, values, fraction: float) -> list:
        return [value for value in values if self.random() < fraction]

    def redelivered(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.some(rows, 0.15)
        self.shuffle(rows)
        return rows

    def moment(self) -> str | None:
        ts = instant(self.choice((1, 2, 4, 7)), self.choice((0, 5.5, 6, 6.5, 7)))
        ts += timedelta(microseconds=self.choice((0, 0, 1)))
        return self.maybe(
            *[ts.isoformat()] * 6,
            ts.astimezone(timezone(timedelta(hours=-5))).isoformat(),
            "soon",
        )

    def player(self, player_id: int | None) -> dict:
        return {
            "id": player_id,
            "web_name": self.maybe(
                *[NAMES[(player_id or 0) % len(NAMES)]] * 5, self.choice(NAMES)
            ),
            "team": self.maybe(1, 1, 1, 2, 9),
            "element_type": self.maybe(1, 1, 1, 2, 7),
            "now_cost": self.maybe(0, 40, 40, 50, 60, 80),
            "transfers_in_event": self.maybe(0, 1000, 2000, 6000),
            "transfers_out_event": self.maybe(0, 500, 3000),
            "total_points": self.maybe(-1, 0, 4, 5, 6, 8),
            "event_points": self.maybe(-2, 0, 3),
            "minutes": self.maybe(0, 179, 180, 400, 400),
            "status": self.maybe("a", "a", "a", "A", "d", "i"),
            "news": self.maybe("", "", "Knock"),
            **{name: self.maybe(*NUMERIC_STRINGS) for name in NUMERIC_STRING_FIELDS},
        }

    def team(self, team_id: int | None) -> dict:
        names = {
            "name": self.maybe("North", "Süd"),
            "short_name": self.maybe("NOR", "SÜD"),
        }
        return {"id": team_id, **names, "strength": self.maybe(1, 3, 5)}

    def gameweek(self, gameweek: int, day: int) -> dict:
        current_gameweek = day // 4
        return {
            "id": gameweek,
            "is_current": self.maybe(
                gameweek == current_gameweek or self.random() < 0.05
            ),
            "is_next": gameweek in (current_gameweek - 3, current_gameweek + 1),
        }

    def match(self, match_id: int) -> dict:
        return {
            "id": match_id,
            "event": self.maybe(1, 2, 3, 6, 7),
            "home": self.maybe(1, 2, 3, 4, 9),
            "away": self.maybe(1, 2, 3, 4, 9),
            "kickoff_time": self.maybe(
                iso_timestamp(3),
                iso_timestamp(3),
                "2024-01-03T08:00:00+02:00",
                iso_timestamp(4),
                "2024-02-30T00:00:00Z",
            ),
            "finished": self.maybe(True, True, False),
            "score": self.maybe({"home": self.maybe(0, 1), "away": self.maybe(0, 1)}),
            "stats": self.maybe(
                [], [None, {"name": 'tiros "á"', "value": self.maybe(3)}]
            ),
        }

    def entry(self) -> dict:
        tags = self.maybe([], ["a", "a", None, "A"], ["a", "b"], ["b", ""])
        return {
            "name": self.maybe("Otters"),
            "profile": self.maybe({"segment": self.maybe("keen"), "tags": tags}),
        }

    def result(self, gameweek: int) -> dict:
        finances = {"value": self.maybe(995, 1003), "bank": self.maybe(0, 10, 25, -10)}
        return {
            "event": gameweek,
            "points": self.maybe(4, 8),
            "event_transfers_cost": self.maybe(0, 4),
            **finances,
        }

    def picks(self) -> list[dict]:
        return [
            {
                "slot": slot,
                "element": self.choice([slot] * 9 + [self.randint(1, 26)]),
                "multiplier": self.maybe(0, 1, 2, 3),
            }
            for slot in self.some(range(1, 16), 0.95)
        ]

    def transfer(self) -> dict:
        player_ids = {
            f"element_{direction}": self.maybe(1, 2, 3, 4, 99)
            for direction in ("in", "out")
        }
        costs = {
            f"element_{direction}_cost": self.maybe(40, 55)
            for direction in ("in", "out")
        }
        return {
            "event": self.maybe(1, 2, 3),
            **player_ids,
            **costs,
            "time": self.moment(),
        }

    def damaged(self, body: object) -> str | None:
        text = json.dumps(
            body, indent=self.choice((None, 1)), ensure_ascii=self.random() < 0.5
        )
        return self.choice(
            [text] * 16
            + [None, text[:-2], f"{text} x", f"{text},1", "<html>", "{}", "[]", "null"]
        )

    def run(self, day: int, hour: float, league: int) -> list[dict]:
        omitted_fields = self.some(
            ("transfers_in_event", "transfers_out_event", "now_cost"), 0.2
        )
        players = [
            {
                name: value
                for name, value in self.player(self.maybe(*range(1, 7))).items()
                if name not in omitted_fields
            }
            | {"shirt": self.maybe(7, "No. 7"), "age": self.maybe(20, 20.5)}
            | {"scouting": self.maybe({"foot": "left"}, {})}
            for _ in range(self.choice((0, 8, 8, 8, 8)))
        ]
        bootstrap_sections = {
            "elements": players,
            "teams": [
                self.team(self.maybe(1, 2)) for _ in range(self.choice((0, 3, 3)))
            ],
            "element_types": [
                {"id": self.maybe(1, 2), "singular_name_short": self.maybe("GK", "DEF")}
                for _ in "abc"
            ],
            "events": [
                self.gameweek(gameweek, day + 4)
                for gameweek in self.sample(range(1, 5), 4)
            ],
        }
        responses = [
            ("bootstrap", None, dict(self.some(bootstrap_sections.items(), 0.93))),
            (
                "fixtures",
                None,
                [self.match(match_id) for match_id in self.some((1, 1, 2), 0.6)],
            ),
            ("weather", None, [{"rain": True}]),
        ]
        for entry in ("1", "2", None):
            responses += [
                ("entry", entry, {"id": 5, **self.entry()}),
                (
                    "history",
                    entry,
                    {
                        "current": [
                            self.result(gameweek) for gameweek in self.some((1, 2), 0.7)
                        ]
                    },
                ),
                (
                    "picks",
                    entry,
                    {
                        "active_chip": self.maybe("wildcard"),
                        "picks": self.some(self.picks(), 0.15),
                    },
                ),
                (
                    "transfers",
                    entry,
                    [self.transfer() for _ in range(self.randint(0, 3))],
                ),
            ]
        return [
            capture(feed, self.damaged(body), day, hour, league, entry)
            for feed, entry, body in responses
        ]

    def tables(self) -> dict[str, list[dict]]:
        def make_league_snapshots(make_row, ids) -> list[dict]:
            return [
                {
                    "day": day,
                    "league_id": 1 + key % 2,
                    "snapshot_ts": instant(day - (day == 5)),
                    **make_row(key),
                }
                for day in DAYS
                for key in self.some(ids, 0.85)
            ]

        def make_entry_snapshots(make_rows) -> list[dict]:
            snapshot_keys = [
                (entry, day)
                for entry in ENTRIES
                for day in self.some(DAYS, 0.1 if entry == "5" else 0.5)
            ]
            return [
                {"entry_id": entry, "day": day, **row}
                for entry, day in snapshot_keys
                for row in make_rows(day)
            ]

        runs = [
            (day, hour, league)
            for day in (1, 2, 3, 5)
            for hour in (0, 23.9999)
            for league in (1, 2)
        ]
        return {
            "feed_payloads": [row for run in runs for row in self.run(*run)],
            "player_snapshots": make_league_snapshots(self.player, range(1, 25)),
            "team_snapshots": make_league_snapshots(self.team, range(1, 6)),
            "fixture_snapshots": make_league_snapshots(self.match, range(1, 60)),
            "gameweek_snapshots": [
                {"day": day, **self.gameweek(week, day)}
                for day in DAYS
                for week in range(1, 8)
            ],
            "entry_snapshots": make_entry_snapshots(lambda day: [self.entry()]),
            "history_snapshots": make_entry_snapshots(
                lambda day: map(self.result, self.some(range(1, day // 4 + 2), 0.5))
            ),
            "pick_snapshots": make_entry_snapshots(
                lambda day: [{"event": day // 4, **pick} for pick in self.picks()]
            ),
            "transfer_snapshots": make_entry_snapshots(
                lambda day: [self.transfer() for _ in range(self.randint(1, 30))]
            ),
            "roster": [
                {"web_name": name, "role": "XI"}
                for name in ("Berg", "Berg", "Avila", "", None)
            ],
        }

    def earlier_seasons(self) -> dict[str, list[dict]]:
        days = [
            365 * year_offset + day
            for year_offset in (-4, -3, -2, -1)
            for day in DAYS[:9]
        ]

        def make_deadline(day: int) -> str | None:
            return self.maybe(
                f"{2023 + day // 365}-12-31T23:00:00-05:00",
                iso_timestamp(day + 30),
                "soon",
            )

        return {
            "season_player_snapshots": [
                {
                    "day": day,
                    **self.player(player_id),
                    "code": self.maybe((player_id + day // 365) % 14 or None),
                }
                for day in days
                for player_id in self.some(
                    range(1, 5 if day // 365 == -2 else 20), 0.95
                )
            ],
            "season_gameweek_snapshots": [
                {
                    "day": day,
                    "id": week,
                    "deadline_time": make_deadline(day),
                    "is_current": self.maybe(True, False),
                }
                for day in self.some(days[2:], 0.8)
                for week in (1, 2)
            ],
        }


def write_edge_case_tables(data_dir: Path, seed: int) -> None:
    generator = _SeasonGenerator(seed)
    for make_tables in (generator.tables, generator.earlier_seasons):
        for table_name, rows in make_tables().items():
            add_input_file(data_dir, table_name, generator.redelivered(rows))
    add_input_file(
        data_dir, "element_types", [{"id": 1, "singular_name_short": "GK"}, {"id": 2}]
    )
