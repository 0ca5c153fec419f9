"""Merge manually maintained files with inconsistent headers into one table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from formcast.functions.text import is_missing
from formcast.sources.conform import (
    SOURCE_FILE,
    conform_to_schema,
    split_usable_layouts,
)
from formcast.sources.csv_files import read_csv
from formcast.sources.layouts import CSV, group_files_by_layout, list_files
from formcast.sources.schemas import SCHEMAS
from formcast.sources.tables import (
    read_parquet,
    create_local_table,
    add_missing_columns,
)


class MergeResult(NamedTuple):
    """The ``rows`` of all usable files, and the files ``skipped`` for lacking the subject column."""

    rows: DataFrame
    skipped: list[str]


def merged_schema_ddl(table_name: str) -> str:
    """Return the fixed output schema of a merge: the declared columns plus ``source_file``."""
    return f"{SCHEMAS[table_name].ddl}, {SOURCE_FILE} string"


def merge_folder(
    spark: SparkSession, folder: str, table_name: str, file_format: str = CSV
) -> MergeResult:
    """Run ``merge_files`` on all files in a folder."""
    return merge_files(spark, list_files(spark, folder), table_name, file_format)


def merge_files(
    spark: SparkSession, files: Sequence[str], table_name: str, file_format: str = CSV
) -> MergeResult:
    """Union CSV or Parquet files under the schema of ``table_name``, resolving columns per file.

    Missing columns, empty strings and ``\\N`` become null in both formats. All other strings are
    unchanged, and rows are not deduplicated.
    """
    layouts, skipped = split_usable_layouts(
        group_files_by_layout(spark, files, file_format), table_name
    )
    if not layouts:
        return MergeResult(
            create_local_table(spark, merged_schema_ddl(table_name), []), skipped
        )
    types = SCHEMAS[table_name].types
    read_layout = partial(read_csv if file_format == CSV else read_parquet, spark)
    df = add_missing_columns(
        conform_to_schema(layouts, table_name, read_layout, with_source=True),
        table_name,
        types,
    )
    string_columns = {
        column: col(column) for column in types if types[column] == "string"
    }
    normalized_columns = {
        column: when(~is_missing(value), value)
        for column, value in string_columns.items()
    }
    return MergeResult(
        df.withColumns(normalized_columns).select(*types, SOURCE_FILE), skipped
    )
