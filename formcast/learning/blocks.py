"""Columnar blocks of binned training rows, which tasks scan repeatedly without per-row decoding."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence, Sized
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Row

from formcast.learning.histograms import LEAF, Level

BLOCK_SCHEMA = "lots binary, winners binary, bins array<binary>"

# Maximum row count at which an array of 8-byte values stays in the CPU cache.
CHUNK_ROWS = 1 << 15

_STORED_BLOCK_ROWS = 1 << 13
# Up to this many nodes, a vectorized comparison per node is faster than a lookup per row.
_SMALL_NODE_COUNT = 128
# Up to this many cuts, a vectorized comparison per cut is faster than a binary search per value.
_SMALL_CUT_COUNT = 64

Part = TypeVar("Part", bound=Sized)


@dataclass(frozen=True)
class Block:
    """A batch of rows: random draws (``lots``), labels (``winners``) and feature-major ``bins``."""

    lots: np.ndarray
    winners: np.ndarray
    bins: np.ndarray

    def __len__(self) -> int:
        return len(self.lots)

    def parts(self, rows: int) -> Iterator[Block]:
        """Split this block into blocks of at most ``rows`` rows."""
        for start in range(0, len(self), rows):
            fields = self.lots, self.winners, self.bins
            yield Block(
                *(
                    np.ascontiguousarray(field[..., start : start + rows])
                    for field in fields
                )
            )


def pack(
    cuts: Sequence[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin rows of ``lot``, ``winner`` and ``features`` and serialize them to ``BLOCK_SCHEMA``."""
    bin_dtype = np.min_scalar_type(max(map(len, cuts)))
    for batch in map(
        pa.concat_batches, group_by_row_count(batches, _STORED_BLOCK_ROWS)
    ):
        values = batch["features"].flatten().to_numpy().reshape(len(batch), -1).T
        bins = [
            _bucketize(*pair).astype(bin_dtype).tobytes() for pair in zip(cuts, values)
        ]
        random_draws = batch["lot"].to_numpy()
        labels = batch["winner"].to_numpy().astype(np.uint8)
        block = {
            "lots": random_draws.tobytes(),
            "winners": labels.tobytes(),
            "bins": bins,
        }
        yield pa.RecordBatch.from_pylist([block])


def _bucketize(cuts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's bin index: how many ascending ``cuts`` it exceeds. NaN exceeds all."""
    if len(cuts) > _SMALL_CUT_COUNT:
        return np.searchsorted(cuts, values)
    values, bins = np.ascontiguousarray(values), np.full(
        len(values), len(cuts), np.uint8
    )
    for cut in cuts:
        bins -= (values <= cut).view(np.uint8)
    return bins


def unpack(rows: int, stored: Iterable[Row]) -> Iterator[Block]:
    """Deserialize the output of ``pack``, concatenating blocks until each reaches ``rows`` rows."""

    def deserialize_block(row: Row) -> Block:
        bin_dtype = f"u{len(row.bins[0]) // len(row.winners)}"
        bins = np.stack([np.frombuffer(feature, bin_dtype) for feature in row.bins])
        return Block(
            np.frombuffer(row.lots, np.uint64),
            np.frombuffer(row.winners, np.uint8),
            bins,
        )

    for blocks in group_by_row_count(map(deserialize_block, stored), rows):
        fields = zip(*((block.lots, block.winners, block.bins) for block in blocks))
        yield Block(*(np.concatenate(field, axis=-1) for field in fields))


def group_by_row_count(parts: Iterable[Part], rows: int) -> Iterator[list[Part]]:
    """Group consecutive non-empty parts until they reach ``rows`` rows, then yield any remainder."""
    buffer = []
    for part in filter(len, parts):
        buffer.append(part)
        if sum(map(len, buffer)) >= rows:
            yield buffer
            buffer = []
    if buffer:
        yield buffer


def runs(rows: int) -> list[slice]:
    """Split ``rows`` rows into evenly sized slices of at most ``CHUNK_ROWS``."""
    num_chunks = -(-rows // CHUNK_ROWS)
    return [
        slice(rows * i // num_chunks, rows * (i + 1) // num_chunks)
        for i in range(num_chunks)
    ]


def pick(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Return ``values[..., places]`` for known-valid indices; bounds checks triple the run time."""
    return values.take(places.astype(np.intp, copy=False), axis=-1, mode="wrap")


def descend(
    bins: np.ndarray, levels: Sequence[Level], tested: dict | None = None
) -> np.ndarray:
    """Return the index of the node each row reaches after traversing ``levels`` of one tree.

    Trees often repeat the same splits, so calls on the same rows can share a ``tested`` cache of
    split results. Both cached results and node membership are bitmaps with one bit per row.
    """
    num_rows = bins.shape[1]
    tested = {} if tested is None else tested
    node_ids = np.zeros(num_rows, np.min_scalar_type(2 ** len(levels)))
    node_masks = {0: np.full(-(-num_rows // 8), 255, np.uint8)}
    for level in levels:
        if len(level.feature) > _SMALL_NODE_COUNT:
            feature = pick(level.feature, node_ids)
            cut = pick(level.cut, node_ids)
            node_ids += node_ids + (
                (feature != LEAF) & (bins[feature, np.arange(num_rows)] > cut)
            )
            continue
        splits = list(zip(level.feature.tolist(), level.cut.tolist()))
        parent_masks, node_masks, level_right_mask = (
            node_masks,
            {},
            np.zeros_like(node_masks[0]),
        )
        for parent_id, left_mask in parent_masks.items():
            feature, cut = split = splits[parent_id]
            if feature != LEAF:
                if split not in tested:
                    tested[split] = np.packbits(bins[feature] > cut)
                node_masks[2 * parent_id + 1] = right_mask = left_mask & tested[split]
                level_right_mask |= right_mask
                left_mask ^= right_mask
            node_masks[2 * parent_id] = left_mask
        node_ids += node_ids + np.unpackbits(level_right_mask, count=num_rows)
    return node_ids
