"""Numeric parsing for string columns, and arithmetic that tolerates invalid input."""

from __future__ import annotations

import math
import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    octet_length,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

# Spark's cast also accepts "NaN", "inf", "2d" and hexadecimal, so validate the format first.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++ *+\z"


def is_finite(number: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(number) < math.inf


def to_number(text: Column) -> Column:
    """Parse a finite decimal such as ``' +3.0'``, returning null for any other string."""
    # Fast path: most values are short digit strings that need no regex or float parsing.
    is_short_digit_string = octet_length(text).between(1, 9) & (
        btrim(text, lit(string.digits)) == ""
    )
    value = text.try_cast("double")
    return (
        when(is_short_digit_string, text.try_cast("int"))
        # Adding zero normalizes "-0" to 0.
        .when(text.rlike(_DECIMAL_PATTERN) & is_finite(value), value + 0.0)
    )


def is_integer(text: Column) -> Column:
    """Check whether the string is all digits, with an optional sign and surrounding spaces."""
    return text.rlike(_INTEGER_PATTERN)


def integer_part(number: Column) -> Column:
    """Truncate toward zero. The result stays a double, so large values cannot overflow."""
    return number - number % 1


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def uniform_draw(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a deterministic pseudo-random number in [0, 1) derived from the arguments.

    Unlike ``rand``, the result is stable across task retries and repartitioning.
    """
    hashed = xxhash64(lit(f"{salt}:{seed}"), *key_cols)
    return shiftrightunsigned(hashed, 11) / float(2**53)
