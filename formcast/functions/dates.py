"""Date parsing for string columns. Invalid dates become null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    lit,
    lower,
    try_to_timestamp,
    when,
)

# English month abbreviations, in calendar order.
MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def to_timestamp(text: Column, other_formats: Sequence[str] = ()) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date as midnight, falling back to the first matching format."""
    iso_date = when(text.rlike(_ISO_DATE), text.try_cast("date"))
    candidates = [
        iso_date,
        *(try_to_timestamp(text, lit(pattern)) for pattern in other_formats),
    ]
    return coalesce(*(candidate.cast("timestamp_ntz") for candidate in candidates))


def date_in_year(year: int, month_abbreviation: Column, day: Column) -> Column:
    """Build a date from a year, a case-insensitive month abbreviation (``'Mar'``) and a day."""
    month = array_position(lit(list(MONTHS)), lower(month_abbreviation))
    return concat(lit(f"{year:04d}-"), month.cast("string"), lit("-"), day).try_cast(
        "date"
    )
