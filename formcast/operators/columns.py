"""Helpers for renaming, casting and adding columns to match an expected schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, lit, when
from pyspark.sql.types import ArrayType, DataType

from formcast.functions.dates import to_timestamp
from formcast.functions.numbers import is_finite, to_number


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so it can contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def constant_array(elements_json: str, element_type: DataType) -> Column:
    """Build an array literal of any length from one JSON string, which Spark constant-folds."""
    return from_json(lit(elements_json), ArrayType(element_type))


def coerce_numeric(df: DataFrame, col_names: Iterable[str]) -> DataFrame:
    """Cast columns to finite doubles. Invalid values become null; missing columns are skipped."""
    dtypes = dict(df.dtypes)

    def to_finite_double(name: str) -> Column:
        if dtypes[name] == "string":
            return to_number(col(name))
        value = col(name).cast("double")
        return when(is_finite(value), value)

    return df.withColumns(
        {name: to_finite_double(name) for name in col_names if name in dtypes}
    )


def coerce_timestamp(
    df: DataFrame, name: str | None, extra_formats: Sequence[str] = ()
) -> DataFrame:
    """Cast a column to ``timestamp_ntz``, if it exists. Invalid values become null."""
    dtype = dict(df.dtypes).get(name)
    if dtype is None:
        return df
    if dtype == "string":
        return df.withColumn(name, to_timestamp(col(name), extra_formats))
    return df.withColumn(name, col(name).cast("timestamp_ntz"))


def resolve_column_names(
    raw_names: Sequence[str], synonyms: Mapping[str, Sequence[str]]
) -> list[str]:
    """Trim column names and map the first match for each canonical name or its synonyms to it.

    Blank or colliding names are suffixed with their index. Like Spark, the check ignores case.
    """
    names = [name.strip() for name in raw_names]
    canonical_by_index = {}
    for canonical, aliases in synonyms.items():
        matched_name = next(
            (name for name in (canonical, *aliases) if name in names), None
        )
        if matched_name:
            canonical_by_index[names.index(matched_name)] = canonical
    used_names = {"", *(name.lower() for name in canonical_by_index.values())}
    for index, name in enumerate(names):
        names[index] = canonical_by_index.get(
            index, f"{name}_{index}" if name.lower() in used_names else name
        )
        used_names.add(names[index].lower())
    return names


def resolve_columns(df: DataFrame, synonyms: Mapping[str, Sequence[str]]) -> DataFrame:
    """Rename the DataFrame's columns using ``resolve_column_names``."""
    return df.toDF(*resolve_column_names(df.columns, synonyms))


def add_missing_columns(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add missing columns with their default values. Nulls in existing columns are not filled."""
    existing_cols = set(df.columns)
    return df.withColumns(
        {name: defaults[name] for name in defaults if name not in existing_cols}
    )
