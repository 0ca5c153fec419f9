"""Clean archived results and join them to the race, driver, constructor and circuit dimensions."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from formcast.functions.points import is_win
from formcast.operators.columns import coerce_numeric
from formcast.operators.joins import lookup_join
from formcast.sources.tables import Tables, add_missing_columns

RESULT_IDS = ("result_id", "race_id", "driver_id", "constructor_id")
RESULT_NUMERIC_COLUMNS = ("grid", "finish_position", "points")

# Dimension table name -> (join key, {output column: source column}).
_DIMENSIONS = {
    "races": (
        "race_id",
        {
            "league_id": "league_id",
            "race_year": "race_year",
            "race_round": "race_round",
            "race_name": "race_name",
            "race_date": "race_date",
            "circuit_id": "circuit_id",
        },
    ),
    "drivers": ("driver_id", {"surname": "surname", "nationality": "nationality"}),
    "constructors": ("constructor_id", {"nationality_constructor": "nationality"}),
    "circuits": (
        "circuit_id",
        {"circuit_name": "circuit_name", "locality": "locality", "country": "country"},
    ),
}

DETAIL_COLUMNS = (
    "race_year",
    "race_round",
    "circuit_id",
    "nationality",
    "nationality_constructor",
    "circuit_name",
    "locality",
    "country",
)


def clean_results(race_results: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the ids, ``extra_columns``, and grid, position and points cast to numbers."""
    return coerce_numeric(
        race_results.select(*RESULT_IDS, *RESULT_NUMERIC_COLUMNS, *extra_columns),
        RESULT_NUMERIC_COLUMNS,
    )


def label_winner(results: DataFrame) -> DataFrame:
    """Add the ``winner`` label: 1 for first place, otherwise 0 (including null positions)."""
    return results.withColumn("winner", is_win(col("finish_position")))


def join_dimensions(
    df: DataFrame, tables: Tables, columns: Collection[str]
) -> DataFrame:
    """Add the requested dimension columns, joining only the tables that provide them.

    Unmatched keys and missing optional columns yield nulls. Dimension keys are unique, so the row
    count is unchanged. Circuit columns require ``circuit_id``, either in ``df`` or in
    ``columns``.
    """
    for table_name, (join_key, _) in _DIMENSIONS.items():
        if (dimension_df := select_dimension(tables, table_name, columns)) is not None:
            df = lookup_join(df, dimension_df, [join_key])
    return df


def select_dimension(
    tables: Tables, table_name: str, columns: Collection[str]
) -> DataFrame | None:
    """Select a dimension's join key and requested columns, or return None if it provides none."""
    join_key, column_mapping = _DIMENSIONS[table_name]
    source_columns = {
        name: source for name, source in column_mapping.items() if name in columns
    }
    if not source_columns:
        return None
    select_exprs = (f"{source} AS {name}" for name, source in source_columns.items())
    return add_missing_columns(
        tables[table_name], table_name, source_columns.values()
    ).selectExpr(join_key, *select_exprs)


def enrich_results(tables: Tables) -> DataFrame:
    """Return one row per result with its race, driver, constructor and circuit attributes."""
    enriched_df = join_dimensions(
        clean_results(tables["race_results"]), tables, DETAIL_COLUMNS
    )
    return enriched_df.select(*RESULT_IDS, *RESULT_NUMERIC_COLUMNS, *DETAIL_COLUMNS)
