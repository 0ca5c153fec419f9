"""Declared schemas of the twelve input tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

# Added to preserve row order when loading a file that has no date column.
LINE_NUMBER = "line_number"


@dataclass(frozen=True)
class TableSchema:
    """Schema of an input table. If ``keyed`` is true, the first column is a unique row id.

    ``numeric_text`` and ``date_text`` name string columns that should hold numbers or dates but
    may contain malformed values. ``headers`` lists the column aliases used by exports, in priority
    order. A source must have the ``required`` columns. ``subject`` optionally names the column that
    identifies each row's entity; files without it are skipped during a merge.
    """

    ddl: str
    required: tuple[str, ...] = ()
    keyed: bool = True
    numeric_text: tuple[str, ...] = ()
    date_text: str | None = None
    headers: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    subject: str | None = None

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.ddl.split(","))

    @property
    def spellings(self) -> dict[str, tuple[str, ...]]:
        """Aliases for each column in priority order, with the camelCase form last."""
        return {
            name: (*self.headers.get(name, ()), to_camel_case(name))
            for name in self.types
        }

    @property
    def row_id(self) -> str | None:
        return next(iter(self.types)) if self.keyed else None


def to_camel_case(name: str) -> str:
    """Convert a snake_case column name to the camelCase used by many exports, e.g. ``raceId``."""
    first, *rest = name.split("_")
    return first + "".join(word.title() for word in rest)


ARCHIVE_SCHEMAS = {
    "race_results": TableSchema(
        "result_id bigint, race_id bigint, driver_id bigint, constructor_id bigint, car_number int,"
        " grid string, finish_position string, position_text string, position_order int,"
        " points string, laps int, race_time string, race_millis string, fastest_lap string,"
        " fastest_lap_time string, fastest_lap_speed string, status_code int,"
        " recorded_at timestamp_ntz",
        required=(
            "race_id",
            "driver_id",
            "constructor_id",
            "grid",
            "finish_position",
            "points",
        ),
        numeric_text=(
            "grid",
            "finish_position",
            "points",
            "race_millis",
            "fastest_lap",
            "fastest_lap_speed",
        ),
        headers={
            "car_number": ("number",),
            "finish_position": ("position",),
            "race_time": ("time",),
            "race_millis": ("milliseconds",),
            "status_code": ("statusId",),
        },
    ),
    "races": TableSchema(
        "race_id bigint, league_id bigint, race_year int, race_round int, circuit_id bigint,"
        " race_name string, race_date date, url string",
        required=("race_id", "race_year", "circuit_id"),
        headers={
            "race_year": ("year",),
            "race_round": ("round",),
            "race_name": ("name",),
            "race_date": ("date",),
        },
    ),
    "drivers": TableSchema(
        "driver_id bigint, driver_ref string, forename string, surname string,"
        " nationality string, url string",
        required=("driver_id", "nationality"),
    ),
    "constructors": TableSchema(
        "constructor_id bigint, constructor_ref string, constructor_name string,"
        " nationality string, url string",
        required=("constructor_id", "nationality"),
        headers={"constructor_name": ("name",)},
    ),
    "circuits": TableSchema(
        "circuit_id bigint, circuit_ref string, circuit_name string, locality string,"
        " country string, lat double, lng double, alt int, url string",
        required=("circuit_id", "country"),
        headers={"circuit_name": ("name",), "locality": ("location",)},
    ),
    "qualifying": TableSchema(
        "qualify_id bigint, race_id bigint, driver_id bigint, constructor_id bigint,"
        " qual_position string, q1 string, q2 string, q3 string",
        required=("race_id", "driver_id"),
        numeric_text=("qual_position",),
        headers={"qual_position": ("position",)},
    ),
    "driver_standings": TableSchema(
        "standing_id bigint, race_id bigint, driver_id bigint, points string,"
        " standing_position string",
        required=("race_id", "driver_id"),
        numeric_text=("points", "standing_position"),
        headers={
            "standing_id": ("driverStandingsId",),
            "standing_position": ("position",),
        },
    ),
}

SEASON_SCHEMAS = {
    "roster": TableSchema(
        "roster_id bigint, league_id bigint, driver_id bigint, constructor_id bigint,"
        " driver_name string, team_name string, nationality string,"
        " constructor_nationality string",
        required=("driver_name",),
        headers={"driver_name": ("driver", "Driver")},
    ),
    "season_results": TableSchema(
        "league_id bigint, race_name string, race_date string, finish_position string,"
        " driver_name string, team_name string, fastest_lap string",
        keyed=False,
        date_text="race_date",
        headers={
            "race_name": ("race", "raceName"),
            "race_date": ("date",),
            "finish_position": ("position",),
            "driver_name": ("driver", "Driver"),
        },
        subject="driver_name",
    ),
    "race_calendar": TableSchema(
        "calendar_id bigint, league_id bigint, entry_text string",
        required=("entry_text",),
    ),
    "driver_aliases": TableSchema(
        "league_id bigint, alias_name string, driver_name string",
        required=("alias_name", "driver_name"),
        keyed=False,
    ),
    "grid_overrides": TableSchema(
        "calendar_id bigint, driver_id bigint, grid_slot int",
        required=("calendar_id", "driver_id", "grid_slot"),
        keyed=False,
    ),
}

SCHEMAS = {**ARCHIVE_SCHEMAS, **SEASON_SCHEMAS}
