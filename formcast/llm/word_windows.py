"""Vectorized word tokenization for a batch of texts, with an anchor hash per sliding window."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa

from formcast.llm.batches import (
    as_binary,
    get_bytes_and_offsets,
    is_ascii_space,
    offsets_to_segment_ids,
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
# Odd multipliers with good bit mixing, taken from the SplitMix64 generator.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class TokenizedTexts:
    """The words of a batch of texts, indexed batch-wide. ``offsets`` marks each text's first word."""

    def __init__(self, texts: pa.Array):
        data, byte_offsets = get_bytes_and_offsets(texts)
        # Insert a space before each text to separate it from the previous one, and pad the end.
        pad_positions = np.concatenate([byte_offsets, np.full(7, len(data))])
        self._data = np.insert(data, pad_positions, ord(" "))
        self._edges = np.flatnonzero(np.diff(is_ascii_space(self._data))) + 1
        self._starts, self._ends = self._edges[::2], self._edges[1::2]
        self.offsets = np.searchsorted(
            self._starts, byte_offsets + np.arange(len(byte_offsets))
        )

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and text index of every ``length``-word window within a text."""
        text_idx = offsets_to_segment_ids(self.offsets)
        window_starts = np.flatnonzero(
            np.arange(len(text_idx)) + length <= self.offsets[1:][text_idx]
        )
        return window_starts, text_idx[window_starts]

    def passages(self, start_idx: np.ndarray, lengths: np.ndarray | int) -> pa.Array:
        """Return the bytes of ``lengths`` words from each start index, including inner whitespace."""
        data = self._data.tobytes()
        spans = zip(
            self._starts[start_idx].tolist(),
            self._ends[start_idx + lengths - 1].tolist(),
        )
        return pa.array([data[start:end] for start, end in spans], pa.binary())

    def symbols(self) -> tuple[np.ndarray, int]:
        """Dictionary-encode the words, returning their codes and the number of distinct words."""
        words_and_gaps = as_binary(self._data, np.concatenate([[0], self._edges]))
        dict_encoded = words_and_gaps.take(
            np.arange(1, len(words_and_gaps), 2)
        ).dictionary_encode()
        return dict_encoded.indices.to_numpy(), len(dict_encoded.dictionary)

    def anchors(
        self, window_starts: np.ndarray, length: int, anchor_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's minimum ``anchor_length``-gram hash and whether its last n-gram has it.

        Equal windows have equal anchors, as do most adjacent windows (winnowing: Schleimer,
        Wilkerson and Aiken, 2003). Collisions between different windows only cost extra work.
        """
        ngram_hashes = reduce(
            lambda acc, x: acc * _HASH_MULTIPLIERS[0] + x,
            _shifted_views(self._hashes(), anchor_length),
        )
        min_hashes = reduce(
            np.minimum, _shifted_views(ngram_hashes, length - anchor_length + 1)
        )[window_starts]
        return (
            min_hashes.view(np.int64),
            min_hashes == ngram_hashes[window_starts + length - anchor_length],
        )

    def _hashes(self) -> np.ndarray:
        """Hash each word by its length and its first and last eight bytes."""
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=1)
        sizes = self._ends - self._starts
        hashes = (
            uint64_view[self._starts] & _LOW_BYTE_MASKS[sizes.clip(max=8)]
        ) * _HASH_MULTIPLIERS[1]
        long_word_idx = np.flatnonzero(sizes > 8)
        hashes[long_word_idx] += uint64_view[self._ends[long_word_idx] - 8] + sizes[
            long_word_idx
        ].astype(np.uint64)
        hashes = (hashes ^ hashes >> 32) * _HASH_MULTIPLIERS[2]
        return hashes ^ hashes >> 32


def _shifted_views(values: np.ndarray, window_size: int) -> list[np.ndarray]:
    """Return ``window_size`` views, where view *i* holds element *i* of every sliding window."""
    num_windows = max(len(values) - window_size + 1, 0)
    return [values[shift : shift + num_windows] for shift in range(window_size)]
