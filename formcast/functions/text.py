"""String helpers for manually entered names: whitespace, comparison keys and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    format_string,
    lower,
    regexp_replace,
    substring_index,
    trim,
    when,
)

SPACE = r"\p{IsWhite_Space}"
# Matches a whitespace run only from its start, which keeps matching linear on long runs.
SPACE_RUN = rf"(?<!{SPACE}){SPACE}++"

# Strings that represent a missing value in exported files.
MISSING_MARKERS = ("", "\\N")


def is_missing(text: Column) -> Column:
    """Check whether a value is null or one of the missing-value markers."""
    return text.isNull() | text.isin(*MISSING_MARKERS)


def strip(text: Column) -> Column:
    """Strip surrounding Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return regexp_replace(text, rf"\A{SPACE}++|{SPACE_RUN}\z", "")


def normalize_key(name: Column) -> Column:
    """Return a comparison key that ignores case and surrounding whitespace."""
    return lower(strip(name.cast("string")))


def title_key(name: Column) -> Column:
    """Return a looser key for race names that also ignores the town suffix, hyphens and spacing."""
    title = lower(substring_index(name.cast("string"), " - ", 1))
    return trim(regexp_replace(title, rf"[\-{SPACE}]++", " "))


def format_percent(probability: Column) -> Column:
    """Format a probability as a percentage such as ``'12.3%'``, using half-even rounding."""
    percent = bround(probability * 100.0, 1)
    return when(probability.isNotNull(), format_string("%.1f%%", percent))
