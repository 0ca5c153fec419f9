"""Load input tables by name from a folder of Parquet files."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import assert_true, coalesce, concat, expr, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formcast.operators.columns import alias_columns, resolve_column_names
from formcast.session import clone_session
from formcast.sources.conform import FILE_ORDER, DEFAULT_LEAGUE_ID, conform_to_schema
from formcast.sources.folders import exists, escape_glob_paths
from formcast.sources.layouts import (
    PARQUET,
    FileLayout,
    group_files_by_layout,
    list_files,
)
from formcast.sources.schemas import SCHEMAS
from formcast.sources.scratch import outside_scopes, scratch_path

log = logging.getLogger(__name__)

Tables = Mapping[str, DataFrame]

# Maps the Arrow types of Parquet columns to the declared types that Spark reads them as.
_ARROW_TO_SPARK_TYPES = {
    "int32": "int",
    "int64": "bigint",
    "double": "double",
    "string": "string",
    "date32[day]": "date",
    "timestamp[us]": "timestamp_ntz",
}
# Per-type sentinel defaults that let a stream distinguish a missing column from a null value.
_MISSING_COLUMN_SENTINELS = {
    "int": "-2147483647",
    "bigint": "-9223372036854775807L",
    "double": "-1.7e308D",
    "string": "'\\u0000absent'",
    "date": "DATE '9999-12-30'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-30 00:00:00'",
}


class ParquetTables(Tables):
    """Mapping of the tables stored as ``<folder>/<name>.parquet``, loaded lazily on first access.

    Each file's columns are resolved against the declared schema; see ``conform_to_schema``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._paths = {name: f"{folder}/{name}.parquet" for name in SCHEMAS}
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            path = self._paths[name]
            if not exists(self._spark, path):
                raise KeyError(f"Table {name} is missing: there is no {path}")
            with outside_scopes():
                self._opened[name] = _read_parquet_table(self._spark, path, name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return (name for name, path in self._paths.items() if exists(self._spark, path))

    def __len__(self) -> int:
        return sum(1 for _ in self)


def create_local_table(
    spark: SparkSession, layout: str | StructType, rows: Sequence[tuple]
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it starts no Python worker."""
    schema = StructType.fromDDL(layout) if isinstance(layout, str) else layout
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def empty_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Return an empty DataFrame with the table's declared schema."""
    return create_local_table(spark, SCHEMAS[table_name].ddl, [])


def table_or_empty(spark: SparkSession, tables: Tables, table_name: str) -> DataFrame:
    """Return an optional table, or log a warning and return an empty one if it is missing."""
    if table_name in tables:
        return tables[table_name]
    log.warning("There is no %s table; going on with an empty one.", table_name)
    return empty_table(spark, table_name)


def add_missing_columns(
    df: DataFrame, table_name: str, columns: Iterable[str]
) -> DataFrame:
    """Add any missing ``columns`` as nulls, using the types declared for ``table_name``."""
    types = SCHEMAS[table_name].types
    missing = [column for column in columns if column not in df.columns]
    return (
        df.withColumns({c: lit(None).cast(types[c]) for c in missing})
        if missing
        else df
    )


def read_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a table's Parquet files from a folder, using the table's declared schema.

    Each column is read from the first of its known names present in the file. A file that lacks the
    row id, subject or a required column fails the query with an error that names the file. To handle
    whitespace-padded headers or different types, or to skip unusable files, see ``streaming.inbox``.
    """
    schema = SCHEMAS[table_name]
    normalize_case = (
        str if spark.conf.get("spark.sql.caseSensitive") == "true" else str.lower
    )
    read_schema = StructType()
    projections = {}
    assertions = []
    for field in StructType.fromDDL(schema.ddl):
        sentinel = _MISSING_COLUMN_SENTINELS[schema.types[field.name]]
        aliases = dict.fromkeys(
            map(normalize_case, (field.name, *schema.spellings[field.name]))
        )
        for alias in aliases:
            read_schema.add(
                alias, field.dataType, metadata={"EXISTS_DEFAULT": sentinel}
            )
        presence_checks = {alias: f"NOT `{alias}` <=> {sentinel}" for alias in aliases}
        when_clauses = " ".join(
            f"WHEN {check} THEN `{alias}`" for alias, check in presence_checks.items()
        )
        default = DEFAULT_LEAGUE_ID if field.name == "league_id" else "NULL"
        projections[field.name] = expr(f"CASE {when_clauses} ELSE {default} END")
        if field.name in (schema.row_id, schema.subject, *schema.required):
            assertions.append(
                _assert_column_present(
                    expr(" OR ".join(presence_checks.values())), field.name
                )
            )

    reader = spark.readStream.schema(read_schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return (
        reader.parquet(folder)
        .filter(coalesce(*assertions).isNull())
        .select(alias_columns(projections))
    )


def read_parquet(
    spark: SparkSession, layout: FileLayout, folder: str | None = None
) -> DataFrame:
    """Read one layout's files, adding ``FILE_ORDER`` and any partition columns under ``folder``."""

    def scan(session: SparkSession) -> DataFrame:
        reader = session.read.option("basePath", folder) if folder else session.read
        file_order = struct("_metadata.file_path", "_metadata.row_index").alias(
            FILE_ORDER
        )
        return reader.parquet(*escape_glob_paths(layout.files)).select("*", file_order)

    if len({name.lower() for name in layout.names}) == len(layout.names):
        return scan(spark)
    # Columns that differ only by case, such as driver and Driver, need a case-sensitive session.
    df = scan(clone_session(spark, {"spark.sql.caseSensitive": "true"}))
    staging_path = scratch_path(spark, "renamed")
    df.toDF(*resolve_column_names(df.columns, {})).write.parquet(staging_path)
    return spark.read.parquet(staging_path).toDF(*df.columns)


def _assert_column_present(is_present: Column, column: str) -> Column:
    error_message = concat("_metadata.file_path", lit(f" has no {column} column."))
    return assert_true(is_present, error_message)


def _read_parquet_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a table, skipping schema inference and column resolution if all files match its schema."""
    schema = SCHEMAS[table_name]
    files = list_files(spark, path)
    layouts = group_files_by_layout(spark, files, PARQUET)
    file_schemas = (
        list(zip(layout.names, map(_ARROW_TO_SPARK_TYPES.get, layout.types)))
        for layout in layouts
    )
    if all(columns == list(schema.types.items()) for columns in file_schemas):
        return spark.read.schema(schema.ddl).parquet(path)
    folder = None if files == [path] else path
    return conform_to_schema(
        layouts, table_name, lambda layout: read_parquet(spark, layout, folder)
    )
