"""NumPy port of Spark's ``xxhash64``, so Python tasks and Column expressions sample identically."""

from __future__ import annotations

import numpy as np

# The seed Spark uses to hash a row.
INITIAL_HASH = np.array([42], np.uint64)

_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4 = 0x85EBCA77C2B2AE63
_P5 = 0x27D4EB2F165667C5


def extend_hash(hashes: np.ndarray, *values: str | np.ndarray) -> np.ndarray:
    """Extend unsigned ``xxhash64(a)`` to ``xxhash64(a, *values)`` for strings, ints and bigints."""
    for value in values:
        if isinstance(value, str):
            data = np.frombuffer(value.encode(), np.uint8)[None]
        else:
            data = np.ascontiguousarray(value)[..., None].view(np.uint8)
        hashes = _xxh64(data, hashes)
    return hashes


def uniform(hashes: np.ndarray) -> np.ndarray:
    """Map each hash to a uniform float in [0, 1)."""
    return (hashes >> 11).view(np.int64) * 2.0**-53


def _xxh64(data: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Compute the XXH64 hash of the bytes along the last axis."""
    size = data.shape[-1]

    def read_word(pos: int, width: int) -> np.ndarray:
        return data[..., pos : pos + width].view(f"<u{width}")[..., 0].astype(np.uint64)

    if size < 32:
        state = seeds + (_P5 + size)
    else:
        lanes = [seeds + offset % 2**64 for offset in (_P1 + _P2, _P2, 0, -_P1)]
        for pos in range(0, size - 31, 32):
            lanes = [
                _xxh64_round(read_word(pos + 8 * i, 8), lane)
                for i, lane in enumerate(lanes)
            ]
        state = sum(map(_rotate_left, lanes, (1, 7, 12, 18)))
        for lane in lanes:
            state = (state ^ _xxh64_round(lane)) * _P1 + _P4
        state += size
    for pos in range(size - size % 32, size - 7, 8):
        state = _rotate_left(state ^ _xxh64_round(read_word(pos, 8)), 27) * _P1 + _P4
    if size % 8 >= 4:
        state = (
            _rotate_left(state ^ read_word(size - size % 8, 4) * _P1, 23) * _P2 + _P3
        )
    for pos in range(size - size % 4, size):
        state = _rotate_left(state ^ read_word(pos, 1) * _P5, 11)
        state *= _P1
    for shift, factor in (33, _P2), (29, _P3):
        state ^= state >> shift
        state *= factor
    state ^= state >> 32
    return state


def _xxh64_round(words: np.ndarray, lane: np.ndarray | int = 0) -> np.ndarray:
    return _rotate_left(lane + words * _P2, 31) * _P1


def _rotate_left(words: np.ndarray, bits: int) -> np.ndarray:
    rotated = words << bits
    rotated |= words >> 64 - bits
    return rotated
