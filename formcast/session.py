"""SparkSession setup with tuned defaults, and helpers for task sizing and concurrent jobs."""

from __future__ import annotations

import gc
import math
import os
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Outcome = TypeVar("Outcome")

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("formcast").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(
    spark: SparkSession, conf_overrides: Mapping[str, str]
) -> SparkSession:
    """Clone the session with config overrides, so jobs in other threads are unaffected."""
    new_session = spark.newSession()
    runtime_conf = dict(spark.conf.getAll.items() - new_session.conf.getAll.items())
    for key, value in {**runtime_conf, **conf_overrides}.items():
        new_session.conf.set(key, value)
    return new_session


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's parent directory to the Python workers' ``PYTHONPATH``.

    This works for a checkout on a single machine. On a cluster, install the package or ship it with
    ``--py-files``.
    """
    package_root = str(Path(__file__).resolve().parents[1])
    worker_env = spark.sparkContext.environment
    paths = [
        path for path in worker_env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if package_root not in paths:
        worker_env["PYTHONPATH"] = os.pathsep.join([*paths, package_root])


def estimate_task_count(spark: SparkSession, work: float, per_task: float = 1) -> int:
    """Return the number of tasks needed for ``work``, capped at ``spark.sql.shuffle.partitions``.

    Use this for compute-heavy stages whose cost adaptive query execution would underestimate from
    their data size.
    """
    max_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(1, min(max_tasks, math.ceil(work / per_task)))


def as_short_task(work: Callable[[Item], Outcome], rows: Item) -> Outcome:
    """Call ``work(rows)`` with reduced GC overhead, for workers that run hundreds of short tasks.

    Python workers run garbage collection after every task, and scanning imported modules can take
    as long as the task itself. Objects that exist before the first call are frozen so that later
    collections skip them.
    """
    _freeze_gc_once()
    return work(rows)


@cache
def _freeze_gc_once() -> None:
    gc.freeze()


def map_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Outcome],
    items: Sequence[Item],
    max_workers: int = 32,
) -> list[Outcome]:
    """Run one Spark job per item, up to ``max_workers`` at a time, and return the results in order.

    Fitting a tree ensemble takes hundreds of short stages, so running jobs sequentially would leave
    executors idle between stages.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent Spark jobs concurrently and return the results in order."""
    return map_concurrently(spark, lambda job: job(), jobs)
