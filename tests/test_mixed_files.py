"""Tests for ingesting folders of files with differing headers. All data is synthetic."""

import gzip
from pathlib import Path

import pyarrow as pa
import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from formcast.cli import main
from formcast.season import queries as season
from formcast.season.standings import driver_standings
from formcast.sources.folders import latest_version
from formcast.sources.layouts import FORMATS, group_files_by_layout, list_files
from formcast.sources.merging import merge_folder
from formcast.sources.tables import ParquetTables, read_stream
from formcast.streaming.inbox import FileIngestTable
from formcast.streaming.season import Standings
from tests.support import column, make_df, collect_sorted_tuples

TABLE_NAME = "season_results"
FILES = {
    "plain": {
        "league_id": [1],
        "race_name": ["Hill"],
        "position": ["1"],
        "driver_name": ["Ada"],
    },
    "turned": {"driver": ["Bo", "Bo"], "position": ["2", "2"], "race": ["", " Sea "]},
    "padded [1]": {
        " Driver ": ["Ada"],
        "raceName ": ["\\N"],
        "position": [3],
        "note": [7],
    },
    "thrice": {"Driver": ["x"], "driver": ["y"], "driver_name": [""], "note": ["n"]},
    "twice": {"Driver": ["x"], "driver": ["Bo"], "raceName": ["x"], "race": ["Bay"]},
    "nameless": {"league_id": [1], "race_name": ["Hill"], "position": ["1"]},
}
COMPARED_COLUMNS = (
    "league_id",
    "driver_name",
    "race_name",
    "finish_position",
    "team_name",
)
EXPECTED_MERGED_ROWS = [
    (1, None, None, None, None),
    (1, "Ada", None, "3", None),
    (1, "Ada", "Hill", "1", None),
    (1, "Bo", None, "2", None),
    (1, "Bo", " Sea ", "2", None),
    (1, "Bo", "Bay", None, None),
]
EXPECTED_POINTS = [("Ada", 25 + 15), ("Bo", 18 + 18)]


def write(folder: Path, file_format: str, *names: str, files=FILES) -> str:
    folder.mkdir(exist_ok=True)
    for name in names or files:
        writer = pyarrow.csv.write_csv if file_format == "csv" else pq.write_table
        writer(pa.table(files[name]), folder / f"{name}.{file_format}")
    return str(folder)


@pytest.fixture
def league(spark, tmp_path):
    pq.write_table(
        pa.table({"driver_name": ["Ada", "Bo"]}), tmp_path / "roster.parquet"
    )
    return season.open_season(spark, str(tmp_path))


@pytest.mark.parametrize("kind", FORMATS)
def test_merge_resolves_columns_per_file(spark, tmp_path, league, kind, caplog):
    merged_df, skipped = merge_folder(
        spark, write(tmp_path / "in", kind), TABLE_NAME, kind
    )
    assert collect_sorted_tuples(merged_df, *COMPARED_COLUMNS) == EXPECTED_MERGED_ROWS
    assert [Path(file).stem for file in skipped] == [
        "nameless"
    ] and "nameless" in caplog.text
    standings_df = driver_standings(league.with_tables(season_results=merged_df))
    assert (
        collect_sorted_tuples(standings_df, "driver_name", "points") == EXPECTED_POINTS
    )


@pytest.mark.parametrize(
    "name, whole, lacking",
    [
        ("drivers", {"driver_id": [1], "nationality": ["a"]}, "nationality"),
        ("roster", {"roster_id": [1], "driver_name": ["a"]}, "roster_id"),
    ],
)
def test_error_reports_file_missing_id_or_required_column(
    spark, tmp_path, name, whole, lacking
):
    files = {
        "good": whole,
        "short": {key: whole[key] for key in whole if key != lacking},
    }
    write(tmp_path / f"{name}.parquet", "parquet", files=files)
    with pytest.raises(ValueError, match=f"{lacking}.* in .*short.parquet"):
        ParquetTables(spark, str(tmp_path))[name]


def test_partition_column_is_preserved_across_layouts(spark, tmp_path):
    (tmp_path / f"{TABLE_NAME}.parquet").mkdir()
    for league_id, alias in ((3, "driver"), (4, "Driver")):
        files = {"part": {alias: [alias], "date": ["2025-03-09"]}}
        write(
            tmp_path / f"{TABLE_NAME}.parquet" / f"league_id={league_id}",
            "parquet",
            files=files,
        )
    df = ParquetTables(spark, str(tmp_path))[TABLE_NAME]
    assert collect_sorted_tuples(df, "league_id", "driver_name") == [
        (3, "driver"),
        (4, "Driver"),
    ]


@pytest.mark.parametrize("kind", FORMATS)
def test_distributed_header_scan_matches_default_with_empty_and_gzip_files(
    spark, tmp_path, kind
):
    folder = write(tmp_path, kind)
    (tmp_path / f"blank.{kind}").touch()
    if kind == "csv":
        (tmp_path / "packed.csv.gz").write_bytes(
            gzip.compress("﻿driver\nZoë\n".encode())
        )
    files = list_files(spark, folder)
    layouts = group_files_by_layout(spark, files, kind)
    assert layouts == group_files_by_layout(spark, files, kind, files_per_task=2)
    expected = {tuple(columns) for columns in FILES.values()}
    assert {layout.names for layout in layouts} == expected | (
        {("driver",)} if kind == "csv" else set()
    )


@pytest.mark.parametrize("kind", FORMATS)
def test_file_stream_accepts_new_layouts_and_ingests_exactly_once(
    spark, tmp_path, kind
):
    def ingest_files(*names):
        ingest_table = FileIngestTable(spark, f"{tmp_path}/merged", TABLE_NAME, kind)
        ingest_table.start(
            write(tmp_path / "in", kind, *names), files_per_batch=2
        ).awaitTermination()
        return ingest_table

    assert ingest_files("nameless").read().isEmpty()
    ingest_table = ingest_files(*list(FILES)[:-1])
    ingest_table.apply(
        make_df(spark, "path string", [(f"{tmp_path}/in/plain.{kind}",)]), batch_id=3
    )
    assert len(list(tmp_path.glob("merged/rows/*"))) == 4
    assert (
        collect_sorted_tuples(ingest_table.read(), *COMPARED_COLUMNS)
        == EXPECTED_MERGED_ROWS
    )
    assert [
        Path(file).stem for file in column(ingest_table.skipped(), "source_file")
    ] == ["nameless"]


def test_row_stream_resolves_column_aliases_and_reports_invalid_file(
    spark, tmp_path, league
):
    def update_standings(*names):
        job = Standings(league, f"{tmp_path}/live")
        stream_df = read_stream(
            spark, write(tmp_path / "in", "parquet", *names, files=files), TABLE_NAME
        )
        job.start(stream_df).awaitTermination()
        return collect_sorted_tuples(job.read(), "driver_name", "points")

    null_names = pa.array([None], pa.string())
    files = FILES | {
        "upper": {"Driver": ["Ada"], "position": ["3"]},
        "null": {"driver_name": null_names, "driver": ["Bo"], "position": ["1"]},
    }
    assert update_standings("plain", "turned", "upper", "null") == EXPECTED_POINTS
    with pytest.raises(
        StreamingQueryException, match="nameless.parquet has no driver_name"
    ):
        update_standings("nameless")


def test_cli_merge_writes_season_folder(spark, tmp_path):
    cli_args = ["--data", write(tmp_path / "in", "csv"), "--output", f"{tmp_path}/out"]
    assert main(["merge", *cli_args]) == 0
    merged_tables = ParquetTables(spark, latest_version(spark, f"{tmp_path}/out").path)
    assert (
        collect_sorted_tuples(merged_tables[TABLE_NAME], *COMPARED_COLUMNS)
        == EXPECTED_MERGED_ROWS
    )
