"""Column expressions over arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    floor,
    get,
    lit,
    log2,
    sequence,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. In a lambda, Spark would recompute it per element."""
    return transform(F.array(value), lambda x: body(x))[0]


def count_at_most(value: Column, sorted_array: Column, size: int) -> Column:
    """Count the elements <= ``value`` in an ascending array of length ``size`` by binary search."""
    steps = lit([2**power for power in reversed(range(size.bit_length()))])

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    return aggregate(steps, lit(0), advance)


def runs(items: Column, is_boundary: Callable[[Column, Column], Column]) -> Column:
    """Split an array into contiguous runs wherever ``is_boundary`` holds for adjacent elements."""

    def split_array(array: Column) -> Column:
        def mark_run_start(item: Column, index: Column) -> Column:
            return when((index == 0) | is_boundary(get(array, index - 1), item), index)

        def slice_runs(start_indices: Column) -> Column:
            def slice_run(start: Column, run_index: Column) -> Column:
                end = coalesce(get(start_indices, run_index + 1), F.size(array))
                return F.slice(array, start + 1, end - start)

            return transform(start_indices, slice_run)

        return let(
            F.filter(transform(array, mark_run_start), lambda index: index.isNotNull()),
            slice_runs,
        )

    return let(items, split_array)


def cumulative_sum(int_array: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Uses a Hillis-Steele scan, doubling the offset on each pass, because appending to an
    accumulator would take quadratic time.
    """

    def scan_step(totals: Column, power: Column) -> Column:
        offset = F.pow(2, power).cast("int")
        return transform(
            totals,
            lambda total, index: total + coalesce(get(totals, index - offset), lit(0)),
        )

    def scan(values: Column) -> Column:
        passes = sequence(lit(0), floor(log2(F.size(values) + 1)))
        return aggregate(passes, values, scan_step)

    return let(int_array.cast("array<long>"), scan)
