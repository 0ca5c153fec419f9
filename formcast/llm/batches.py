"""Running array code in tasks: Arrow batches of bounded size, and ragged NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from formcast.session import add_package_to_worker_path

Batches = Iterator[pa.RecordBatch]

# Text handled at once. Temporary arrays are some tens of times as large.
BATCH_BYTES = 2 << 20


def map_batches(
    rows: DataFrame, work: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Stream every partition through ``work``."""
    add_package_to_worker_path(rows.sparkSession)
    return rows.mapInArrow(work, schema)


def map_groups(
    rows: DataFrame, key: str, work: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Hand the rows of each ``key`` to ``work`` at once. The caller must bound their number."""
    add_package_to_worker_path(rows.sparkSession)
    return rows.groupBy(key).applyInArrow(lambda group: work(group), schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    work: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Like ``map_groups`` for the rows that two tables have for each key; either may have none."""
    add_package_to_worker_path(left.sparkSession)
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(work, schema)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = BATCH_BYTES
) -> Batches:
    """Cut batches so that a text or list ``column`` holds at most ``limit`` units plus one row."""
    for batch in batches:
        for start, end in iter_run_spans(get_offsets(batch[column])[:-1] // limit):
            yield batch.slice(start, end - start)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], column: str) -> Batches:
    """Regroup batches so that no run of equal numbers in ``column`` is divided between two."""
    held = None
    for batch in filter(len, batches):
        batch = batch if held is None else pa.concat_batches([held, batch])
        last_run = run_offsets(batch[column].to_numpy())[-2]
        if last_run:
            yield batch.slice(0, last_run)
        held = batch.slice(last_run)
    if held is not None:
        yield held


def get_offsets(array: pa.Array) -> np.ndarray:
    """Where each text or list starts among the values of all, from 0, and where the last ends."""
    if not len(array):
        return np.zeros(1, np.int64)
    kind = np.int64 if str(array.type).startswith("large_") else np.int32
    stored = np.frombuffer(array.buffers()[1], kind, array.offset + len(array) + 1)
    offsets = stored[array.offset :].astype(np.int64)
    return offsets - offsets[0]


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and their offsets."""
    offsets = get_offsets(texts)
    if not offsets[-1]:
        return np.zeros(0, np.uint8), offsets
    return (
        np.frombuffer(pa.concat_arrays([texts]).buffers()[2], np.uint8, offsets[-1]),
        offsets,
    )


def as_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``bytes_in``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def is_ascii_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are a blank, or a control character from tab to carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """One list per pair of neighbouring offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_single_list(values: np.ndarray | pa.Array) -> pa.ListArray:
    """All values as the list of a single row."""
    return as_lists(values, np.array([0, len(values)]))


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of neighbouring offsets."""
    return as_lists(lists.flatten(), get_offsets(lists)[offsets])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The offsets of pieces of these sizes, laid end to end."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For every value, the number of the piece that it lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All ``range(start, start + size)``, end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs in which no column changes."""
    changes = np.zeros(len(columns[0]) + 1, bool)
    changes[[0, -1]] = True
    for column in columns:
        changes[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(changes)


def iter_run_spans(labels: np.ndarray) -> Iterator[tuple[int, int]]:
    """The start and end of each run of equal labels."""
    offsets = run_offsets(labels).tolist()
    return zip(offsets, offsets[1:])
