"""Small synthetic archive and season tables with deliberately dirty data.

The tables contain ordinary races with a learnable outcome, mixed with edge-case values. They are
also skewed: one driver, one team, one race and one league each hold a large share of the rows.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from formcast.sources.schemas import SCHEMAS
from tests.support import make_arrow_table

EDGE_CASE_NUMBERS = [
    *[
        None,
        "",
        "\\N",
        "R",
        "NaN",
        "inf",
        "-Infinity",
        "2d",
        "1f",
        "0x10",
        "1,5",
        "1e999",
        "\t3",
    ],
    *[
        "3\n",
        "٣",
        " ",
        " 1",
        "01 ",
        "+1",
        "1.0",
        "1e0",
        "-0",
        "0.5",
        "2.5",
        "-3",
        "4e1",
    ],
]
EDGE_CASE_STRINGS = [
    *[None, "Unknown", "north", "North ", "Ünterland", "Ａrc", "\U0001f3c1 Isles"],
    *['say "go"', "a,b", "two\nlines", "back\\slash", "ends in \\", " padded ", "#1"],
]
EDGE_CASE_DATES = [
    None,
    "TBC",
    "2025-02-30",
    "2025-3-9",
    " 2025-03-09",
    "2025-03-09T10:00",
    "9/3/25",
]
EDGE_CASE_CALENDAR_ENTRIES = [
    "Odd Cup (31 Feb) (2 Nov)",
    "Odd Cup (3 Xyz)",
    "Odd Cup (3 March)",
    "\u00a0Odd Cup - Up-Town(2\u00a0NOV)\t",
    "Odd Cup (5 Oct) night race",
    "Odd Cup (6oct) - completed\u00a0",
    "Odd Cup (7 Oct) - pit lane uncompleted",
    "Odd Cup (0 Oct)",
    "GRAND-PRIX 1 - Town (1 Oct)",
    "",
]
NATIONS = ["North", "South", "East", "West"]
BUSY_DRIVER = BUSY_TEAM = BUSY_LEAGUE = 1


def write_tables(output_dir: Path, seed: int = 7) -> str:
    """Write all twelve tables as Parquet and return the output directory."""
    rng = random.Random(seed)
    for name, rows in {
        **_generate_archive_tables(rng),
        **_generate_season_tables(rng),
    }.items():
        rng.shuffle(rows)
        pq.write_table(
            make_arrow_table(SCHEMAS[name].ddl, rows), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _maybe_edge_case(
    rng: random.Random, edge_cases: list, default, probability: float = 0.05
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _with_row_ids(rng: random.Random, id_column: str, rows: list[dict]) -> list[dict]:
    ids = rng.sample(range(-50, 10 * len(rows)), len(rows))
    return [{**row, id_column: row_id} for row, row_id in zip(rows, ids)]


def _generate_archive_tables(rng: random.Random) -> dict[str, list[dict]]:
    races, entries = [], []
    for year in range(2012, 2025):
        for league_id in (BUSY_LEAGUE, 2, 3):
            for round_number in range(1, 6 if league_id == BUSY_LEAGUE else 3):
                race_date = date(year, 3, 1) + timedelta(days=30 * round_number)
                race_id = 10**12 + len(races) + _maybe_edge_case(rng, [10_000], 0)
                races.append(
                    {
                        "race_id": race_id,
                        "league_id": league_id,
                        "race_year": _maybe_edge_case(rng, [None], year, 0.03),
                        "race_round": round_number,
                        "circuit_id": _maybe_edge_case(
                            rng, [None, 99], rng.randint(1, 12)
                        ),
                        "race_name": _maybe_edge_case(
                            rng, EDGE_CASE_STRINGS, f"Race {len(races)}", 0.3
                        ),
                        "race_date": _maybe_edge_case(rng, [None], race_date),
                    }
                )
                entries += _generate_race_entries(rng, race_id, league_id, race_date)
    # Add a heavily duplicated (race, driver) key, and entries with no match in the races table.
    entries += [{**entries[0], "driver_id": BUSY_DRIVER, "place": 9}] * (
        len(entries) // 3
    )
    entries += _generate_race_entries(rng, 5, 2, date(2020, 1, 1))[:2]

    def fuzz_number(value) -> str | None:
        return _maybe_edge_case(rng, EDGE_CASE_NUMBERS, str(value))

    def fuzz_text(value: str) -> str | None:
        return _maybe_edge_case(rng, EDGE_CASE_STRINGS, value, 0.4)

    results = [
        {
            **entry,
            "grid": fuzz_number(entry["slot"]),
            "finish_position": fuzz_number(entry["place"]),
            "points": fuzz_number(max(0, 10 - 1.5 * entry["place"])),
            "fastest_lap_speed": fuzz_number(rng.choice([120, 160, 200, 200.5, 360])),
            "recorded_at": _maybe_edge_case(
                rng, [datetime(2024, 5, 5, 1, 2, 3, 456)], entry["at"]
            ),
        }
        for entry in entries
    ]
    qualifying = [
        {**e, "qual_position": fuzz_number(e["slot"])}
        for e in entries
        if rng.random() < 0.8
    ]
    standings = [
        {
            **e,
            "points": fuzz_number(rng.randint(-2, 60)),
            "standing_position": fuzz_number(e["place"]),
        }
        for e in entries
        if rng.random() < 0.8
    ]
    return {
        "races": races,
        "race_results": _with_row_ids(rng, "result_id", results),
        "qualifying": _with_row_ids(rng, "qualify_id", qualifying),
        "driver_standings": _with_row_ids(rng, "standing_id", standings),
        "drivers": [
            {
                "driver_id": n,
                "surname": fuzz_text(f"Name {n}"),
                "nationality": fuzz_text(rng.choice(NATIONS)),
            }
            for n in range(1, 38)
        ],
        "constructors": [
            {"constructor_id": n, "nationality": fuzz_text(rng.choice(NATIONS))}
            for n in range(1, 19)
        ],
        "circuits": [
            {
                "circuit_id": n,
                "circuit_name": name,
                "country": fuzz_text("North"),
                "lat": 10.0**-n,
            }
            for n, name in enumerate(EDGE_CASE_STRINGS, start=1)
        ],
    }


def _generate_race_entries(
    rng: random.Random, race_id: int, league_id: int, race_date: date
) -> list[dict]:
    """Generate ten entries for a race, with stronger drivers tending to start and finish ahead."""
    drivers = [10 * league_id + offset for offset in range(9)] + [BUSY_DRIVER]
    grid = sorted(drivers, key=lambda driver: drivers.index(driver) + rng.gauss(0, 3))
    finish_order = sorted(
        grid, key=lambda driver: grid.index(driver) + rng.gauss(0, 1.5)
    )
    return [
        {
            "race_id": race_id,
            "driver_id": driver,
            "constructor_id": BUSY_TEAM if driver % 10 < 3 else driver // 2,
            "slot": grid.index(driver) + 1,
            "place": finish_order.index(driver) + 1,
            "at": datetime(race_date.year, race_date.month, race_date.day, 18),
        }
        for driver in drivers
    ]


def _generate_season_tables(rng: random.Random) -> dict[str, list[dict]]:
    roster, results, calendar, aliases = [], [], [], []
    # League 4 has no roster, league 5 no results and league 6 no calendar.
    for league_id, roster_size in {
        BUSY_LEAGUE: 300,
        2: 12,
        3: 2,
        4: 0,
        5: 11,
        6: 4,
    }.items():
        names = [f"Driver {n}" for n in range(max(roster_size, 3))]
        edge_case_names = [
            None,
            "driver 1",
            "Driver 1 ",
            "Nobody",
            "D. 0",
            "D. 1",
            "Dee",
        ]
        roster += [
            {
                "league_id": league_id,
                "driver_id": _maybe_edge_case(rng, [None, 0], n),
                "driver_name": _maybe_edge_case(
                    rng, [None, names[0]], names[n], 0.1 * (league_id != 5)
                ),
                "team_name": _maybe_edge_case(
                    rng, [*EDGE_CASE_STRINGS, *["Big"] * 15], f"Team {n // 2}", 0.4
                ),
                "nationality": _maybe_edge_case(
                    rng, [*EDGE_CASE_STRINGS, "Newland"], rng.choice(NATIONS), 0.3
                ),
            }
            for n in range(roster_size)
        ]
        for race in range(0 if league_id == 5 else 8):
            title = f"Grand Prix {race}"
            edge_case_titles = [
                None,
                " ",
                title.upper(),
                f"\t{title}\u00a0",
                title.replace(" ", "-"),
            ]
            for position, name in enumerate(
                rng.sample(names, min(len(names), 40)), start=1
            ):
                result = {
                    "league_id": league_id,
                    "race_name": _maybe_edge_case(rng, edge_case_titles, title, 0.1),
                    "race_date": _maybe_edge_case(
                        rng, EDGE_CASE_DATES, f"2025-0{race // 2 + 3}-09", 0.1
                    ),
                    "finish_position": _maybe_edge_case(
                        rng, [*EDGE_CASE_NUMBERS, "DNF"], str(position), 0.1
                    ),
                    "driver_name": _maybe_edge_case(rng, edge_case_names, name, 0.15),
                    "fastest_lap": rng.choice([None, None, None, "", "1:20.000"]),
                }
                results += [result] * _maybe_edge_case(rng, [2, 60], 1, 0.02)
        if league_id != 6:
            valid_entries = [
                f"Grand Prix {n}{' - Town' * (n % 2)} ({n + 25} Sep)" for n in range(6)
            ]
            valid_entries += [
                f"Grand Prix {n}{' - Town' * (n % 2)} ({n - 5} Oct)"
                for n in range(6, 10)
            ]
            calendar += [
                {"league_id": league_id, "entry_text": text}
                for text in valid_entries + EDGE_CASE_CALENDAR_ENTRIES
            ]
        alias_chain = [f"Link {n}" for n in range(2 * league_id + 8)] + ["Driver 2"]
        alias_pairs = [
            ("D. 0", "Driver 0"),
            ("D. 1", "Driver 1"),
            ("D. 1", "Driver 1"),
            ("Dee", "D. 1"),
        ]
        alias_pairs += [
            ("Driver 1", "Driver 0"),
            ("Lost", "Nobody"),
            ("Me", "Me"),
            ("Into", "Tick"),
        ]
        alias_pairs += [
            ("Tick", "Tock"),
            ("Tock", "Tick"),
            *zip(alias_chain, alias_chain[1:]),
        ]
        aliases += [
            {"league_id": league_id, "alias_name": alias, "driver_name": target}
            for alias, target in alias_pairs
        ]

    calendar = _with_row_ids(rng, "calendar_id", calendar)
    grid_slots = [None, 1, 2, 9]
    overrides = [
        {
            "calendar_id": entry["calendar_id"],
            "driver_id": n,
            "grid_slot": rng.choice(grid_slots),
        }
        for entry in [*rng.sample(calendar, 40), {"calendar_id": -999}]
        for n in rng.sample(range(15), 5)
    ]
    return {
        "roster": _with_row_ids(rng, "roster_id", roster),
        "season_results": results,
        "race_calendar": calendar,
        "driver_aliases": aliases,
        "grid_overrides": overrides + overrides[:30],
    }
