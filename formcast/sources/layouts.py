"""Detect the schema of each source file and group files by layout.

Only the Parquet footer or CSV header is read. Large file sets are distributed across Spark tasks,
which open them through Arrow. Small file sets, and files on storage that Arrow cannot access, are
read through Hadoop without running a Spark job.
"""

from __future__ import annotations

import csv
import io
import json
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from formcast.session import add_package_to_worker_path, estimate_task_count
from formcast.sources import folders

CSV, PARQUET = FORMATS = ("csv", "parquet")
FILES_PER_TASK = 128

_HEADER_BYTES = 1 << 16
_MAX_THREADS = 16


class FileLayout(NamedTuple):
    """Files with the same column ``names`` and Arrow ``types``, and the size of each in bytes."""

    names: tuple[str, ...]
    types: tuple[str, ...]
    files: Mapping[str, int]

    def __str__(self) -> str:
        first, *rest = self.files
        return f"{first} and {len(rest)} more" if rest else first


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Return ``[path]`` for a file, or the data files that Spark discovers for a folder."""
    file_system, hadoop_path = folders.resolve_hadoop_path(spark, path)
    if file_system.getFileStatus(hadoop_path).isFile():
        return [path]
    return [
        unquote(uri) for uri in spark.read.format("binaryFile").load(path).inputFiles()
    ]


def group_files_by_layout(
    spark: SparkSession,
    files: Sequence[str],
    kind: str,
    files_per_task: int = FILES_PER_TASK,
) -> list[FileLayout]:
    """Group files by schema, skipping blank files. ``kind`` must be one of ``FORMATS``."""
    if kind not in FORMATS:
        raise ValueError(f"Unknown file format {kind!r}; choose from {FORMATS}.")
    metadata = {}
    if len(files) > files_per_task:
        add_package_to_worker_path(spark)
        files_df = spark.createDataFrame(pa.table({"file": files}))
        partitioned_df = files_df.repartition(
            estimate_task_count(spark, len(files), files_per_task)
        )
        metadata_df = partitioned_df.mapInArrow(
            partial(_inspect_file_batches, kind), "file string, facts string"
        )
        metadata = {
            row.file: json.loads(row.facts) for row in metadata_df.dropna().collect()
        }
    remaining = [file for file in files if file not in metadata]
    if len(remaining) == 1:
        metadata[remaining[0]] = _inspect_file(spark, kind, remaining[0])
    else:
        with ThreadPoolExecutor(_MAX_THREADS) as pool:
            metadata.update(
                zip(remaining, pool.map(partial(_inspect_file, spark, kind), remaining))
            )

    files_by_schema = defaultdict(dict)
    for file, (size, names, types) in sorted(metadata.items()):
        files_by_schema[tuple(names), tuple(types)][file] = size
    return [
        FileLayout(names, types, sizes)
        for (names, types), sizes in files_by_schema.items()
        if names
    ]


def _inspect_file(
    spark: SparkSession, kind: str, file: str
) -> tuple[int, list[str], list[str]]:
    size = folders.size_in_bytes(spark, file)
    if not size:
        return 0, [], []
    if kind == PARQUET:
        return size, *_read_parquet_schema(
            pa.BufferReader(folders.read_parquet_footer(spark, file, size))
        )
    return size, *_parse_csv_header(
        folders.read_first_bytes(spark, file, _HEADER_BYTES)
    )


def _inspect_file_batches(
    kind: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def read_metadata_json(file: str) -> str | None:
        if kind == CSV and not file.endswith((".csv", ".gz", ".bz2")):
            return None
        try:
            file_system, path = FileSystem.from_uri(
                quote(file, ":/@").replace("s3a://", "s3://")
            )
            with file_system.open_input_file(path) as source:
                if kind == PARQUET:
                    return json.dumps([source.size(), *_read_parquet_schema(source)])
                with file_system.open_input_stream(path) as stream:
                    return json.dumps(
                        [source.size(), *_parse_csv_header(stream.read(_HEADER_BYTES))]
                    )
        except (OSError, pa.ArrowException):
            return None

    for batch in batches:
        metadata = pa.array(
            map(read_metadata_json, batch["file"].to_pylist()), pa.string()
        )
        yield batch.append_column("facts", metadata)


def _read_parquet_schema(source: pa.NativeFile) -> tuple[list[str], list[str]]:
    schema = pq.read_schema(source)
    return schema.names, [str(dtype).removeprefix("large_") for dtype in schema.types]


def _parse_csv_header(header_bytes: bytes) -> tuple[list[str], list[str]]:
    records = csv.reader(
        io.StringIO(header_bytes.decode("utf-8-sig", "replace"), newline="")
    )
    names = next(filter(None, records), [])
    return (names, ["string"] * len(names)) if "".join(names).strip() else ([], [])
