"""Fingerprints of labelled rows that are independent of row order and partitioning.

Rows are hashed together with their ids, and the hashes are summed exactly. The team features are
running sums whose low-order bits depend on how long histories were split, so they cannot be hashed.
They are summed with a random sign per row instead: rounding errors stay far below any real change,
and changes in different rows do not cancel out.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    coalesce,
    isnull,
    lit,
    shiftright,
    signum,
    xxhash64,
)

from formcast.functions.numbers import uniform_draw

_RUNNING_SUM_FEATURES = (
    "constructor_points_mean",
    "constructor_points_std",
    "constructor_position_mean",
)
# Scaled by the square root of the row count. Rounding errors are at least 100 times smaller.
_TOLERANCE = 1e-11
# Hashes are summed in three parts of at most this many bits, so sums fit 64 bits for 2**41 rows.
_PART_BITS = 22


class Fingerprint(NamedTuple):
    """The row count, the sum of the row hashes, and signed ``sums`` of the running-sum features."""

    rows: int = 0
    digest: int = 0
    sums: Mapping[str, float] = {}

    def matches(self, other: Fingerprint) -> bool:
        """Return whether both fingerprints represent the same ids, labels and features."""
        tolerance = _TOLERANCE * math.sqrt(self.rows)
        return (self.rows, self.digest, set(self.sums)) == (
            *other[:2],
            set(other.sums),
        ) and all(
            abs(total - other.sums[name]) <= tolerance
            for name, total in self.sums.items()
        )


def fingerprints(
    df: DataFrame, features: Sequence[str], group_col: str
) -> dict[str, Fingerprint]:
    """Fingerprint each of a small number of groups, in one pass that shuffles only aggregates."""
    sum_cols = [name for name in features if name in _RUNNING_SUM_FEATURES]
    # xxhash64 skips nulls, so hash a null indicator for each feature as well.
    hash_cols = [
        *map(isnull, features),
        *(name for name in features if name not in sum_cols),
    ]
    df = df.withColumn("_hash", xxhash64("result_id", "winner", *hash_cols))
    *low_parts, high_part = (shiftright("_hash", _PART_BITS * i) for i in range(3))
    parts = [*(part.bitwiseAND(2**_PART_BITS - 1) for part in low_parts), high_part]

    def combine_parts(totals: Sequence[int]) -> int:
        return sum(total << _PART_BITS * i for i, total in enumerate(totals))

    def signed_sum(name: str) -> Column:
        draw = 2 * uniform_draw(0, name, "result_id") - 1
        return coalesce(F.sum((signum(draw) + draw) * asinh(name)), lit(0.0))

    part_sums = array(*map(F.sum, parts))
    totals_df = df.groupBy(group_col).agg(
        F.count("*"), part_sums, *map(signed_sum, sum_cols)
    )
    return {
        group: Fingerprint(count, combine_parts(hash_sums), dict(zip(sum_cols, sums)))
        for group, count, hash_sums, *sums in totals_df.collect()
    }
