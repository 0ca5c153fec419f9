"""Materialize intermediate results to shared storage so that they survive executor loss.

Each run writes to its own scratch folder. Loops and micro-batches clean up incrementally with
``release`` or ``scratch_scope``; any remaining data is deleted when the application exits.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from formcast.sources.folders import resolve_hadoop_path, temporary_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# By default, Parquet only checks the row group size every 100 rows.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}

_paths_in_scope: ContextVar[list[str]] = ContextVar("scratch paths")
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It may only be unset in local mode, where it defaults to the system temporary directory.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    return tempfile.gettempdir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path, deleted when the innermost scope (or else the run) ends."""
    path = _new_scratch_path(spark, label)
    _paths_in_scope.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data created inside the block on exit."""
    created_paths: list[str] = []
    token = _paths_in_scope.set(created_paths)
    try:
        yield
    finally:
        _paths_in_scope.reset(token)
        for path in created_paths:
            _delete_scratch_path(spark, path)


@contextmanager
def outside_scopes() -> Iterator[None]:
    """Retain the scratch data created inside the block for the whole run, as caches require."""
    token = _paths_in_scope.set([])
    try:
        yield
    finally:
        _paths_in_scope.reset(token)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each job, for job sequences that materialize their results."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize(rows: DataFrame, lasting: bool = False) -> DataFrame:
    """Compute a DataFrame once by writing it to scratch storage as Parquet and reading it back.

    Unlike a checkpoint, this supports column pruning and gives the join planner accurate sizes.
    Set ``lasting`` for cached tables, which must outlive the scope that first requests them.
    """
    return _store(
        rows,
        (_new_scratch_path if lasting else scratch_path)(rows.sparkSession, "table"),
    )


def materialize_large_rows(rows: DataFrame, lasting: bool = False) -> DataFrame:
    """Like ``materialize``, with small row groups to limit task memory for megabyte-sized rows."""
    path = (_new_scratch_path if lasting else scratch_path)(rows.sparkSession, "table")
    return _store(rows, path, compression="zstd", **_SMALL_ROW_GROUPS)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate scratch data it created."""
    path = scratch_path(spark, "table")
    with scratch_scope(spark):
        return _store(build(), path)


def release(*tables: DataFrame) -> None:
    """Delete the files of tables returned by ``materialize``. They must not be read afterwards."""
    for table in tables:
        _delete_scratch_path(table.sparkSession, _table_paths.pop(table))


def _new_scratch_path(spark: SparkSession, label: str) -> str:
    return f"{temporary_folder(spark, get_checkpoint_dir(spark))}/{label}-{uuid.uuid4().hex}"


def _store(rows: DataFrame, path: str, **options) -> DataFrame:
    rows.write.options(**options).parquet(path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _table_paths[materialized_df] = path
    return materialized_df


def _delete_scratch_path(spark: SparkSession, own_path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, own_path)
    file_system.delete(hadoop_path, True)
