"""Hadoop file system helpers and versioned folders with atomic commits.

Versions are immutable. A writer populates a new folder and writes the commit marker last, so
readers see the previous version until the commit, and interrupted writes are ignored.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

_COMMIT_MARKER = "_FINISHED"
_VERSION_NAME_PATTERN = re.compile(r"(\d{10})-([a-z]+)-[0-9a-f]+")

_temporary_folders: dict[str, str] = {}


class Version(NamedTuple):
    """A committed version folder. ``kind`` is a label chosen by the writer."""

    number: int
    kind: str
    path: str


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder, or 0 if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        file_system.getContentSummary(hadoop_path).getLength()
        if exists(spark, path)
        else 0
    )


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's file and subfolder names, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)]


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small new file without running a Spark job."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file without running a Spark job."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write UTF-8 text using ``write_bytes``."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read UTF-8 text using ``read_bytes``."""
    return read_bytes(spark, path).decode()


def read_first_bytes(spark: SparkSession, path: str, length: int) -> bytes:
    """Read a file's first bytes without running a Spark job, decompressing by file extension."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory(file_system.getConf()).getCodec(hadoop_path)
    stream = file_system.open(hadoop_path)
    with closing(codec.createInputStream(stream) if codec else stream) as decompressed:
        return bytes(decompressed.readNBytes(length))


def read_parquet_footer(spark: SparkSession, path: str, file_size: int) -> bytes:
    """Read the footer of a Parquet file of ``file_size`` bytes without running a Spark job."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        # A Parquet file ends with the metadata length followed by four magic bytes.
        stream.seek(trailer_offset := max(file_size - 8, 0))
        trailer = bytes(stream.readAllBytes())
        if trailer[4:] != b"PAR1":
            raise ValueError(f"{path} is not a Parquet file.")
        stream.seek(trailer_offset - int.from_bytes(trailer[:4], "little"))
        return bytes(stream.readAllBytes())


def escape_glob_paths(paths: Iterable[str]) -> list[str]:
    """Escape glob metacharacters so that Spark readers treat the paths literally."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]


def temporary_folder(spark: SparkSession, parent: str) -> str:
    """Get or create this run's temporary folder under ``parent``. Hadoop deletes it on exit."""
    if parent not in _temporary_folders:
        path = f"{parent}/formcast-{uuid.uuid4().hex}"
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)
        _temporary_folders[parent] = path
    return _temporary_folders[parent]


def iter_committed_versions(spark: SparkSession, folder: str) -> Iterator[Version]:
    """Yield the committed versions in a folder, newest first."""
    for name in sorted(list_directory(spark, folder), reverse=True):
        match = _VERSION_NAME_PATTERN.fullmatch(name)
        if match and exists(spark, f"{folder}/{name}/{_COMMIT_MARKER}"):
            yield Version(int(match[1]), match[2], f"{folder}/{name}")


def latest_version(spark: SparkSession, folder: str) -> Version | None:
    """Return the latest committed version, or ``None`` if there is none."""
    return next(iter_committed_versions(spark, folder), None)


@contextmanager
def new_version(
    spark: SparkSession, folder: str, kind: str, number: int | None = None
) -> Iterator[str]:
    """Yield the output path of a new version, and commit it if the block exits without an error."""
    if number is None:
        latest = latest_version(spark, folder)
        number = latest.number + 1 if latest else 0
    path = f"{folder}/{number:010d}-{kind}-{uuid.uuid4().hex[:12]}"
    yield path
    write_text(spark, f"{path}/{_COMMIT_MARKER}", "")
