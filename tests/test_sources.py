"""Tests for source table profiling and scratch storage. All test data is synthetic."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from formcast.season.form import get_recent_results
from formcast.session import map_concurrently
from formcast.sources import profiling, scratch
from tests.support import (
    column,
    make_df,
    list_scratch_tables,
    settings,
    table,
    collect_sorted_tuples,
)


def write_csv_file(directory: Path, content: str) -> str:
    path = directory / "source.csv"
    path.write_bytes(content.encode())
    return str(path)


def test_describe_tables_includes_empty_tables(spark):
    standings_df = make_df(
        spark, "points double, note string", [(1.5, "åb"), (1.5, None), (None, "c")]
    )
    report_df = profiling.describe_tables(
        {"driver_standings": standings_df, "other": standings_df.limit(0)}
    )
    assert collect_sorted_tuples(report_df) == [
        ("driver_standings", "note", 3, 1, 2, 3, None),
        ("driver_standings", "points", 3, 1, 1, None, 3.0),
        ("other", "note", 0, 0, 0, 0, None),
        ("other", "points", 0, 0, 0, None, None),
    ]


def test_cleanup_scope_releases_own_scratch_tables_across_threads(spark):
    outer_df = scratch.materialize(spark.range(3))
    tables_before = list_scratch_tables(spark)
    result_df = scratch.materialize_with_cleanup(
        spark,
        lambda: map_concurrently(spark, scratch.materialize, [outer_df, outer_df])[0],
    )
    assert (
        len(list_scratch_tables(spark) - tables_before) == 1 and result_df.count() == 3
    )
    scratch.release(result_df)
    assert list_scratch_tables(spark) == tables_before
    with pytest.raises(KeyError):
        scratch.release(outer_df.limit(1))


def test_cluster_requires_shared_checkpoint_dir():
    def make_stub_session(master, conf):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf=conf)

    checkpoint_conf = {scratch.CHECKPOINT_SETTING: "hdfs:///shared/"}
    assert (
        scratch.get_checkpoint_dir(make_stub_session("yarn", checkpoint_conf))
        == "hdfs:///shared"
    )
    assert Path(scratch.get_checkpoint_dir(make_stub_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_dir(make_stub_session("yarn", {}))
