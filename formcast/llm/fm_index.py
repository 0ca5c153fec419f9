"""An FM-index over integer sequences (Ferragina and Manzini, 2000).

Instead of the text, the index stores its Burrows-Wheeler transform in a wavelet tree, using about
log2(alphabet size) bits per symbol. Patterns are found by *backward search*: each symbol, from
last to first, narrows a suffix array interval with two rank queries. When a match cannot be
extended, it falls back to the parent LCP interval, which yields *matching statistics* in linear
time (Ohlebusch, Gog and Kügel, 2010). The search is vectorized across query sequences.
"""

from __future__ import annotations

import numpy as np

from formcast.llm.batches import sizes_to_offsets, offsets_to_segment_ids

_SEPARATOR = 0
_LOW_BIT_MASKS = np.array([2**bits - 1 for bits in range(64)], np.uint64)


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.pad(bits, (0, 64 - len(bits) % 64))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._words)).astype(
            np.int32
        )
        self.zeros = len(bits) - int(self._ones_before[-1])

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        rank_in_word = np.bitwise_count(
            self._words.take(word_idx) & _LOW_BIT_MASKS.take(positions & 63)
        )
        return self._ones_before.take(word_idx) + rank_in_word


class WaveletTree:
    """A balanced wavelet tree that stores each level as a single bit vector."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        # Partitioning from the least significant bit up leaves symbols sorted after the last level.
        for bit in range((alphabet_size - 1).bit_length()):
            is_set = (symbols >> bit & 1).astype(bool)
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate([symbols[~is_set], symbols[is_set]])

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the count of all smaller symbols plus the symbol's rank at each position."""
        for bit, level in enumerate(self._levels):
            ones_before = level.rank(positions)
            positions = np.where(
                symbols & 1 << bit, level.zeros + ones_before, positions - ones_before
            )
        return positions


class FMIndex:
    """An index of sequences with symbols below ``alphabet_size``, for matches up to ``depth`` long.

    ``symbols`` holds the concatenated sequences, delimited by ``offsets``. Matches never cross a
    sequence boundary.
    """

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, alphabet_size: int, depth: int
    ):
        text = np.insert(symbols.astype(np.int64) + 1, offsets[1:], _SEPARATOR)
        suffix_array = _build_suffix_array(text)
        self._size, self._depth = len(text), depth
        self._transform = WaveletTree(text[suffix_array - 1], alphabet_size + 1)
        self._shared = _build_lcp_array(text, suffix_array, depth)
        self._starts = sizes_to_offsets(text != _SEPARATOR)[suffix_array].astype(
            np.int32
        )
        self._index_intervals()

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, start_limits: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position of the query sequences.

        Position ``i`` of sequence ``s`` only matches indexed occurrences that start before
        ``start_limits[s] + i``. Querying an indexed sequence with its own offset as the limit
        therefore matches only earlier occurrences.
        """
        match_lengths = np.zeros(len(symbols), np.int32)
        limits = (
            np.arange(len(symbols))
            + (start_limits - offsets[:-1])[offsets_to_segment_ids(offsets)]
        )
        start, pos = offsets[:-1], offsets[1:] - 1
        length = np.zeros_like(pos)
        interval = np.stack([length, length + self._size])

        while (is_active := pos >= start).any():
            if not is_active.all():
                start = start[is_active]
                pos = pos[is_active]
                length = length[is_active]
                interval = interval[:, is_active]
            narrowed = self._transform.sorted_rank(symbols[pos] + 1, interval)
            is_match = narrowed[0] < narrowed[1]
            is_match[is_match] = (
                self._earliest(*narrowed[:, is_match]) < limits[pos[is_match]]
            )
            should_advance = is_match | (length == 0)
            interval = np.where(is_match, narrowed, interval)
            length = length + is_match
            match_lengths[pos[is_match]] = length[is_match]
            pos = pos - should_advance

            # On a mismatch, fall back to the parent interval. At maximum depth, shorten the match
            # by one symbol so it can be extended again.
            boundary = np.where(
                self._shared[interval[0]] > self._shared[interval[1]], *interval
            )
            length = np.where(
                is_match, np.minimum(length, self._depth - 1), self._shared[boundary]
            )
            interval = np.where(
                length <= self._shared[boundary], self._enclosing[:, boundary], interval
            )
        return match_lengths

    def _index_intervals(self) -> None:
        """Precompute each interval's minimum start and each boundary's narrowest enclosing interval."""
        self._enclosing = np.zeros((2, self._size + 1), np.int32)
        self._enclosing[1] = self._size
        self._least_start = np.zeros(self._size, np.int32)
        for length in np.unique(self._shared)[1:]:
            split_points = np.flatnonzero(self._shared < length)
            boundaries = np.flatnonzero(self._shared == length)
            interval_idx = np.searchsorted(split_points, boundaries) - 1
            low, high = self._enclosing[:, boundaries] = (
                split_points[interval_idx],
                split_points[interval_idx + 1],
            )
            min_starts = np.minimum.reduceat(self._starts, split_points[:-1])
            self._least_start[self._home(low, high)] = min_starts[interval_idx]

    def _home(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the endpoint that uniquely identifies each interval of two or more suffixes."""
        return np.where(self._shared[low] > self._shared[high], low, high - 1)

    def _earliest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return np.where(
            high - low > 1, self._least_start[self._home(low, high)], self._starts[low]
        )


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Separators are distinct and sort by position."""
    size = len(text)
    keys = np.where(text == _SEPARATOR, np.arange(size), size + text)
    ranks = np.zeros(2 * size, np.int64)
    prefix_length = 1
    while True:
        order = np.argsort(keys)
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) > 0)
        if ranks.max(initial=0) == size:
            return order
        keys = ranks[:size] * (size + 1) + ranks[prefix_length : size + prefix_length]
        prefix_length *= 2


def _build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Build the longest common prefix (LCP) array, capped at ``depth`` and with 0 at both ends."""
    lcp = np.zeros(len(text) + 1, np.min_scalar_type(depth))
    matching = np.arange(1, len(text))
    for step in range(depth):
        symbol = text[suffix_array[matching] + step]
        matching = matching[
            (symbol == text[suffix_array[matching - 1] + step]) & (symbol != _SEPARATOR)
        ]
        lcp[matching] += 1
    return lcp
