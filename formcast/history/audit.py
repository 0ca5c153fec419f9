"""Data quality checks for rows that feature building would silently null, miss or double-count."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, struct, when

from formcast.functions.numbers import to_number
from formcast.functions.text import is_missing
from formcast.history.driver_form import ENTRY_KEYS
from formcast.operators.joins import lookup_join
from formcast.sources.schemas import ARCHIVE_SCHEMAS
from formcast.sources.tables import Tables


@dataclass(frozen=True)
class _AuditRules:
    numbers: Sequence[str] = ()
    refers_to: Sequence[str] = ()
    required: Sequence[str] = ()
    once_per_entry: bool = False


_AUDIT_RULES = {
    "race_results": _AuditRules(
        numbers=["grid", "finish_position", "points"],
        refers_to=["races", "drivers", "constructors"],
        once_per_entry=True,
    ),
    "qualifying": _AuditRules(
        numbers=["qual_position"], refers_to=["races", "drivers"], once_per_entry=True
    ),
    "driver_standings": _AuditRules(
        numbers=["points", "standing_position"],
        refers_to=["races", "drivers"],
        once_per_entry=True,
    ),
    "races": _AuditRules(refers_to=["circuits"], required=["race_year", "circuit_id"]),
}


def audit_history(tables: Tables) -> DataFrame:
    """Return one row per data quality fault, identifying its table, row and column.

    Numeric columns must still be raw strings. ``not_a_number`` is an unparseable numeric value,
    ``unmatched`` a foreign key missing from its dimension table, ``repeated`` a duplicate of a
    race and driver pair with a lower row id, and ``missing`` a race with a null year or circuit.
    """
    return reduce(
        DataFrame.union,
        (_audit_table(tables, name, rules) for name, rules in _AUDIT_RULES.items()),
    )


def _audit_table(tables: Tables, table_name: str, rules: _AuditRules) -> DataFrame:
    row_id_col = ARCHIVE_SCHEMAS[table_name].row_id
    faults = [
        _fault_when(col(column).isNull(), column, "missing")
        for column in rules.required
    ]
    for column in rules.numbers:
        is_unparseable = ~is_missing(col(column)) & to_number(col(column)).isNull()
        faults.append(_fault_when(is_unparseable, column, "not_a_number"))

    df = tables[table_name]
    for dimension in rules.refers_to:
        join_key = ARCHIVE_SCHEMAS[dimension].row_id
        dimension_keys_df = tables[dimension].select(
            join_key, lit(True).alias(f"in_{dimension}")
        )
        df = df.join(dimension_keys_df, join_key, "left")
        is_unmatched = col(join_key).isNotNull() & col(f"in_{dimension}").isNull()
        faults.append(_fault_when(is_unmatched, join_key, "unmatched"))
    if rules.once_per_entry:
        duplicates_df = (
            tables[table_name]
            .groupBy(*ENTRY_KEYS)
            .agg(F.min(row_id_col).alias("first_id"), count("*").alias("copies"))
            .filter(col("copies") > 1)
        )
        df = lookup_join(df, duplicates_df, ENTRY_KEYS)
        faults.append(
            _fault_when(col(row_id_col) > col("first_id"), "driver_id", "repeated")
        )

    return (
        df.select(
            col(row_id_col).alias("row_id"), explode(array(*faults)).alias("found")
        )
        .filter(col("found").isNotNull())
        .select(lit(table_name).alias("table_name"), "row_id", "found.*")
    )


def _fault_when(condition: Column, column: str, fault_type: str) -> Column:
    fault_struct = struct(
        lit(column).alias("column_name"), lit(fault_type).alias("fault")
    )
    return when(condition, fault_struct)
