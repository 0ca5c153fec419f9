"""Helpers shared by the tests."""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formcast.operators.ordered import SLICE_ROWS_SETTING
from formcast.sources.folders import list_directory, temporary_folder
from formcast.sources.schemas import SCHEMAS
from formcast.sources.scratch import get_checkpoint_dir


def data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def make_arrow_table(ddl: str, rows) -> pa.Table:
    """Build an Arrow table with the given schema from tuples or dicts. Dicts may omit columns."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, ddl: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(ddl, rows), StructType.fromDDL(ddl))


def table(spark: SparkSession, name: str, rows) -> DataFrame:
    return make_df(spark, SCHEMAS[name].ddl, rows)


def write_parquet_tables(output_dir: Path, **tables) -> str:
    """Write all twelve tables as Parquet, empty unless passed as rows or a (ddl, rows) tuple."""
    for name, schema in SCHEMAS.items():
        table_spec = tables.get(name, [])
        ddl, rows = (
            table_spec if isinstance(table_spec, tuple) else (schema.ddl, table_spec)
        )
        pq.write_table(make_arrow_table(ddl, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def list_scratch_tables(spark: SparkSession) -> set[str]:
    """Return the names of the intermediate tables currently stored for this run."""
    names = list_directory(spark, temporary_folder(spark, get_checkpoint_dir(spark)))
    return {name for name in names if name.startswith("table")}


def column(df: DataFrame, name: str, *order_by: str) -> list:
    """Collect a column's values, sorted by ``order_by`` or, by default, the column itself."""
    return [row[name] for row in df.orderBy(*order_by or [name]).collect()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    columns = columns or tuple(df.columns)
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def override_slice_size(spark: SparkSession, max_rows: int):
    """Temporarily treat groups with more than ``max_rows`` rows as too large for one task."""
    return settings(spark, {SLICE_ROWS_SETTING: max_rows})


def run_sql(query: str, input_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return connection.sql(query).to_arrow_table()


def _sort_table(data: pa.Table) -> pa.Table:
    non_float_cols = [
        field.name for field in data.schema if not pa.types.is_floating(field.type)
    ]
    keys = {name: data[name] for name in non_float_cols}
    keys |= {
        name: pc.round(data[name], 6)
        for name in data.column_names
        if name not in non_float_cols
    }
    return data.take(
        pc.sort_indices(pa.table(keys), [(name, "ascending") for name in keys])
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name


def assert_matches_sql(df: DataFrame, query: str, input_dir: str) -> None:
    assert_same_rows(df.toArrow(), run_sql(query, input_dir))


def pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    positives = scores[labels == 1][:, None]
    negatives = scores[labels == 0][None, :]
    return float(np.mean((positives > negatives) + 0.5 * (positives == negatives)))


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its physical plan, as finalized by adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()
