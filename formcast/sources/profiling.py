"""Column-level data profiling, and type inference for files without a declared schema."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    length,
    lit,
    posexplode,
    when,
)

from formcast.functions.numbers import is_integer, to_number
from formcast.operators.columns import quoted
from formcast.sources.csv_files import read_fields
from formcast.sources.schemas import SCHEMAS
from formcast.sources.tables import Tables

_FIELD_KINDS = ("missing", "whole", "fraction", "text")


def describe_tables(tables: Tables) -> DataFrame:
    """Return one row of statistics per table and column, to reconcile a load with its source.

    Includes exact row, null and distinct counts, the total length of string columns, and the sum
    of numeric columns stored as strings.
    """
    return reduce(
        DataFrame.union, (_profile_table(name, df) for name, df in tables.items())
    )


def infer_types(string_tables: Tables) -> DataFrame:
    """Return one row per table and string column, with the narrowest type that fits all values.

    Scans every row, because a single nonconforming value can change the inferred type.
    """
    counts_df = reduce(
        DataFrame.union, (_count_field_kinds(*item) for item in string_tables.items())
    )
    has_kind = {kind: col(f"{kind}_count") > 0 for kind in _FIELD_KINDS}
    inferred_type = (
        when(has_kind["text"], "string")
        .when(has_kind["fraction"], "double")
        .when(has_kind["whole"], "bigint")
        .otherwise("string")
    )
    return counts_df.select(
        "table_name",
        "column_name",
        inferred_type.alias("inferred_type"),
        *(f"{kind}_count" for kind in _FIELD_KINDS),
    )


def load_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV source without a declared schema and cast it to the types from ``infer_types``."""
    raw_df = read_fields(spark, path)
    types = dict(
        infer_types({path: raw_df}).select("column_name", "inferred_type").collect()
    )
    return raw_df.select(
        *(col(quoted(name)).cast(types[name]).alias(name) for name in raw_df.columns)
    )


def _cells(df: DataFrame, to_string: Callable[[Column], Column]) -> DataFrame:
    """Unpivot to one row per cell, with its column ``position``, string ``value`` and a weight of 1.

    Each column also gets a zero-weight null cell, so that empty tables are still reported.
    """
    values = array(*(to_string(col(quoted(name))) for name in df.columns))
    cells_df = df.select(
        posexplode(values).alias("position", "value"), lit(1).alias("weight")
    )
    positions_df = df.sparkSession.range(len(df.columns), numPartitions=1)
    return cells_df.union(positions_df.selectExpr("int(id)", "string(null)", "0"))


def _label_columns(table_name: str, df: DataFrame) -> dict[str, Column]:
    return {
        "table_name": lit(table_name),
        "column_name": get(lit(df.columns), "position"),
    }


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    """Compute value frequencies for all columns in one pass, then aggregate them by column."""
    value, frequency = col("value"), col("copies")
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    numeric_text_columns = (
        list(SCHEMAS[table_name].numeric_text) if table_name in SCHEMAS else []
    )

    def weighted_sum(columns: list[str], measure: Column) -> Column:
        is_selected = col("column_name").isin(columns)
        return F.sum(when(is_selected, coalesce(measure * frequency, lit(0))))

    return (
        _cells(df, lambda field: field.cast("string"))
        .groupBy("position", "value")
        .agg(F.sum("weight").alias("copies"))
        .withColumns(_label_columns(table_name, df))
        .groupBy("table_name", "column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(when(value.isNull(), frequency)).alias("null_count"),
            count(value).alias("distinct_count"),
            weighted_sum(string_columns, length(value)).alias("char_count"),
            weighted_sum(numeric_text_columns, value.try_cast("double")).alias(
                "number_sum"
            ),
        )
    )


def _classify_field(field: Column) -> Column:
    return (
        when(field.isNull(), "missing")
        .when(is_integer(field), "whole")
        .when(to_number(field).isNotNull(), "fraction")
        .otherwise("text")
    )


def _count_field_kinds(table_name: str, df: DataFrame) -> DataFrame:
    counts = [
        count_if(col("value") == kind).alias(f"{kind}_count") for kind in _FIELD_KINDS
    ]
    return (
        _cells(df, _classify_field)
        .groupBy("position")
        .agg(*counts)
        .withColumns(_label_columns(table_name, df))
    )
