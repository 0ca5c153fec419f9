"""Pack integer tables into compact byte strings to reduce shuffle row count and size.

A *table* is a 2D array of non-negative integers in which each array row holds one data column.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from formcast.llm.batches import (
    as_binary,
    get_bytes_and_offsets,
    offsets_to_segment_ids,
    run_offsets,
)

# Shorter runs are stored uncompressed, which avoids per-run Python overhead.
_MIN_PACKED_RUN_LENGTH = 64


def pack(table: Iterable[np.ndarray]) -> bytes:
    """Compress a table one byte plane at a time, since bytes of equal significance are similar."""
    columns = [np.ascontiguousarray(column, "<i8") for column in table]
    widths = [
        max(1, -(-int(column.max(initial=0)).bit_length() // 8)) for column in columns
    ]
    compressor = zstandard.ZstdCompressor(1).compressobj(sum(widths) * len(columns[0]))
    chunks = [bytes([len(widths), *widths])]
    for column, width in zip(columns, widths):
        for plane in column.view(np.uint8).reshape(-1, 8).T[:width]:
            chunks.append(compressor.compress(plane.copy()))
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, compressor.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """Decompress a table produced by ``pack``."""
    widths = packed[1 : 1 + packed[0]]
    frame = packed[1 + packed[0] :]
    data = np.frombuffer(zstandard.decompress(frame), np.uint8)
    planes = iter(np.split(data, sum(widths)))
    table = np.zeros((len(widths), len(data) // sum(widths)), "<i8")
    for column, width in zip(table, widths):
        for byte_index in range(width):
            column.view(np.uint8)[byte_index::8] = next(planes)
    return table


def pack_runs(table: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Split a table at ``offsets`` and encode each run as a row of ``size`` and ``packed``."""
    sizes = np.diff(offsets)
    is_long = sizes >= _MIN_PACKED_RUN_LENGTH
    short_values = np.ascontiguousarray(table[:, np.repeat(~is_long, sizes)].T, "<i8")
    uncompressed = as_binary(
        short_values.ravel(), np.append(0, np.cumsum(sizes * ~is_long)) * 8 * len(table)
    )
    long_spans = zip(offsets[:-1][is_long], offsets[1:][is_long])
    compressed = pa.array(
        [pack(table[:, start:end]) for start, end in long_spans], pa.binary()
    )
    return {
        "size": pa.array(sizes),
        "packed": pc.replace_with_mask(uncompressed, is_long, compressed),
    }


def unpack_runs(runs: pa.Table, num_columns: int) -> np.ndarray:
    """Decode rows produced by ``pack_runs`` and concatenate them into one table."""
    sizes = runs["size"].to_numpy()
    packed = runs["packed"].combine_chunks()
    is_long = sizes >= _MIN_PACKED_RUN_LENGTH
    table = np.empty((num_columns, sizes.sum()), np.int64)
    short_values = get_bytes_and_offsets(packed.filter(~is_long))[0].view("<i8")
    table[:, np.repeat(~is_long, sizes)] = short_values.reshape(-1, num_columns).T
    for run, end, size in zip(
        packed.filter(is_long), np.cumsum(sizes)[is_long], sizes[is_long]
    ):
        table[:, end - size : end] = unpack(run.as_py())
    return table


def factorize_entries(table: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct entry, in sorted entry order, and every entry's dense rank.

    Columns are combined into one sort key, which is replaced by its rank before it would overflow.
    """
    key, *other_columns = table
    for column in other_columns:
        radix = int(column.max(initial=0)) + 1
        if (int(key.max(initial=0)) + 1) * radix >= 2**63:
            key = factorize_entries([key])[1]
        key = key * radix + column
    sort_order = np.argsort(key)
    offsets = run_offsets(key[sort_order])
    ranks = np.empty(len(key), np.int64)
    ranks[sort_order] = offsets_to_segment_ids(offsets)
    return sort_order[offsets[:-1]], ranks
