"""A word-level cache that avoids tokenizing the same word repeatedly.

With the byte-level BPE pre-tokenization pattern, a match never extends from non-whitespace into
whitespace or from a letter into punctuation, and never depends on the preceding text. Text can
therefore be split at these boundaries and each word encoded independently. Most are cache hits.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from formcast.llm.batches import (
    as_binary,
    get_bytes_and_offsets,
    is_ascii_space,
    concat_lists,
)

EncodeFn = Callable[[pa.StringArray], pa.ListArray]
SplitFn = Callable[[pa.Array], tuple[pa.StringArray, np.ndarray]]

CACHE_BYTES = 24 << 20
# Lookup time per batch is proportional to the cache size, so batches should not be too small.
TEXT_BYTES_PER_BATCH = 8 << 20

# The second-to-last byte of every multi-byte UTF-8 whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
_ASCII_LETTERS = tuple(ascii_letters.encode())


def find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a word-boundary mask over all offsets in UTF-8 ``data``, including the end offset.

    A word ends where whitespace begins, and where a comma or period follows an ASCII letter.
    """
    is_space = is_ascii_space(data)
    space_starts = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    after_multibyte_space = (data[space_starts - 1] >= 0x80) & np.isin(
        data[space_starts - 2], _WIDE_SPACE_BYTES
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_starts[~after_multibyte_space]] = True
    punctuation_idx = (
        np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    )
    is_boundary[punctuation_idx[np.isin(data[punctuation_idx - 1], _ASCII_LETTERS)]] = (
        True
    )
    return is_boundary


def cut_into_words(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Return the words of all texts, including leading whitespace, and each text's word offset."""
    data, offsets = get_bytes_and_offsets(texts)
    is_boundary = find_word_boundaries(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return as_binary(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


class WordCache:
    """Encodes texts word by word, caching the results up to ``capacity`` bytes."""

    def __init__(
        self,
        encode_words: EncodeFn,
        capacity: int = CACHE_BYTES,
        cut: SplitFn = cut_into_words,
    ):
        self._encode_words = encode_words
        self._cut = cut
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        words, word_offsets = self._cut(texts)
        dict_encoded = words.dictionary_encode()
        # Build the hash table on the batch's words and probe with the cache to keep the table small.
        batch_idx = (
            pc.index_in(self._words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_idx = np.full(len(dict_encoded.dictionary), -1, np.int32)
        cache_idx[batch_idx[batch_idx >= 0]] = np.flatnonzero(batch_idx >= 0)

        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        new_words = dict_encoded.dictionary.take(misses)
        ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        if self._words.nbytes + new_words.nbytes + ids.nbytes <= self._capacity:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return concat_lists(
            ids.take(cache_idx).take(dict_encoded.indices), word_offsets
        )
