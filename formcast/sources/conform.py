"""Conform source files to their declared table schema, one file layout at a time."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from formcast.operators.columns import (
    quoted,
    resolve_columns,
    resolve_column_names,
    add_missing_columns,
)
from formcast.operators.ranking import with_row_number
from formcast.sources.layouts import FileLayout
from formcast.sources.schemas import LINE_NUMBER, SCHEMAS

log = logging.getLogger(__name__)

# Default for single-league files, which have no league_id column.
DEFAULT_LEAGUE_ID = 1
# Struct column added by readers to sort rows in file order. Its first field is ``file_path``.
FILE_ORDER = "_file_order"
SOURCE_FILE = "source_file"


def split_usable_layouts(
    layouts: Sequence[FileLayout], table_name: str
) -> tuple[list[FileLayout], list[str]]:
    """Return the usable layouts and the files skipped (and logged) for lacking the subject column."""
    schema = SCHEMAS[table_name]
    usable, skipped = [], []
    for layout in layouts:
        if schema.subject in (
            None,
            *resolve_column_names(layout.names, schema.spellings),
        ):
            usable.append(layout)
        else:
            skipped += layout.files
    for file in skipped:
        log.warning("Leaving out %s: it has no %s column.", file, schema.subject)
    return usable, skipped


def conform_to_schema(
    layouts: Sequence[FileLayout],
    table_name: str,
    read_layout: Callable[[FileLayout], DataFrame],
    with_source: bool = False,
) -> DataFrame:
    """Read each layout, conform it to the schema of ``table_name`` and union the results.

    Column names are trimmed and resolved per layout, including camelCase and known aliases. Values
    that cannot be cast to the declared type become null. Undeclared columns are kept, and cast to
    string if their type differs between layouts. An optional column is null for files that lack it,
    and omitted if all files do. A missing required column raises an error that names the file.

    If any file has the subject column, files without it are logged and skipped. Rows are numbered
    in file order if the table lacks its id column or, for results, its date column.
    ``with_source`` adds a ``source_file`` column.
    """
    schema = SCHEMAS[table_name]
    if any(
        schema.subject in resolve_column_names(layout.names, schema.spellings)
        for layout in layouts
    ):
        layouts = split_usable_layouts(layouts, table_name)[0]
    layout_dfs = [
        _apply_declared_schema(read_layout(layout), layout, table_name)
        for layout in layouts
    ]
    df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        _reconcile_column_types(layout_dfs),
    )
    if schema.row_id in df.columns:
        for layout, layout_df in zip(layouts, layout_dfs):
            if schema.row_id not in layout_df.columns:
                raise ValueError(
                    f"Table {table_name} has {schema.row_id}, but not in {layout}"
                )
    elif schema.row_id:
        df = with_row_number(df, [], [FILE_ORDER], schema.row_id, kind="bigint")
    if schema.date_text and schema.date_text not in df.columns:
        df = with_row_number(df, [], [FILE_ORDER], LINE_NUMBER, kind="bigint")
    if with_source:
        df = df.withColumn(SOURCE_FILE, col(FILE_ORDER)["file_path"])
    declared_columns = [column for column in schema.types if column in df.columns]
    extra_columns = [
        column for column in df.columns if column not in (*declared_columns, FILE_ORDER)
    ]
    return df.selectExpr(*map(quoted, [*declared_columns, *extra_columns]))


def _apply_declared_schema(
    df: DataFrame, layout: FileLayout, table_name: str
) -> DataFrame:
    schema = SCHEMAS[table_name]
    df = resolve_columns(df, schema.spellings)
    actual_types = dict(df.dtypes)
    missing = [column for column in schema.required if column not in actual_types]
    if missing:
        raise ValueError(
            f"Table {table_name} lacks required columns: {', '.join(missing)} in {layout}"
        )
    casts = {
        c: dtype
        for c, dtype in schema.types.items()
        if actual_types.get(c, dtype) != dtype
    }
    df = df.withColumns({c: col(c).try_cast(dtype) for c, dtype in casts.items()})
    if "league_id" in schema.types:
        return add_missing_columns(
            df, {"league_id": lit(DEFAULT_LEAGUE_ID).cast("bigint")}
        )
    return df


def _reconcile_column_types(dfs: Sequence[DataFrame]) -> list[DataFrame]:
    """Cast columns to string where their type differs between the DataFrames."""
    types_by_column = defaultdict(set)
    for df in dfs:
        for column, dtype in df.dtypes:
            types_by_column[column.lower()].add(dtype)

    def cast_conflicts_to_string(df: DataFrame) -> DataFrame:
        conflicting = [
            column for column in df.columns if len(types_by_column[column.lower()]) > 1
        ]
        return df.withColumns({c: col(quoted(c)).cast("string") for c in conflicting})

    return [cast_conflicts_to_string(df) for df in dfs]
