"""Championship points and scores derived from finishing positions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import element_at, greatest, lit, when

from formcast.functions.numbers import flag, integer_part


@dataclass(frozen=True)
class PointsScale:
    """Championship points by finishing position, plus the fastest-lap bonus."""

    places: tuple[int, ...] = (25, 18, 15, 12, 10, 8, 6, 4, 2, 1)
    lap_bonus: int = 1

    @property
    def most_per_race(self) -> int:
        return max(self.places) + self.lap_bonus

    def for_place(self, position: Column) -> Column:
        """Return the points for a position, truncated to an integer; 0 if null or out of range."""
        is_scoring_position = (position >= 1) & (position < len(self.places) + 1)
        points = element_at(lit(list(self.places)), position.cast("int"))
        return when(is_scoring_position, points).otherwise(0)

    def for_lap(self, fastest_lap: Column) -> Column:
        """Return the fastest-lap bonus if a lap time is recorded, regardless of position."""
        return flag(fastest_lap != "") * self.lap_bonus


def is_win(position: Column) -> Column:
    """Return the winner label: 1 for first place, 0 for any other or null position."""
    return flag(position == 1)


def position_score(position: Column, base: int = 26) -> Column:
    """Return a form score that decreases by one per place, clamped at 0. Null scores 0."""
    return greatest(base - integer_part(position), lit(0.0))
