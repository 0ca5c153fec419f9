"""An n-gram trie built from Elias-Fano sequences (Pibiri and Venturini, 2017).

Level *n* stores the n-grams in sorted order as four flat arrays:

``pointers``
    The start offset of the successors of each context (a node in the previous level).
``words``
    Each n-gram's last word id, offset by the entry preceding its context's range. This makes the
    whole level monotonic, so a word lookup is a successor search relative to its context.
``shares``
    The discounted probability of the last word given its context, quantized to one byte.
``weights``
    The backoff weight of the n-gram as a context, quantized to one byte.

The arrays are concatenated, followed by their sizes, and are read zero-copy from any buffer.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from formcast.llm import elias_fano
from formcast.llm.batches import sizes_to_offsets, run_offsets
from formcast.llm.elias_fano import EliasFano

CERTAIN, IMPOSSIBLE = 0, 255
# Codes are evenly spaced in sqrt(-log2(p)), so high probabilities get the finest resolution.
_STEPS_PER_ROOT_BIT = 36
PROBABILITIES = np.append(
    2.0 ** -np.square(np.arange(IMPOSSIBLE) / _STEPS_PER_ROOT_BIT), 0
)

_MAGIC_BYTES = b"EF-TRIE1"
_ARRAYS_PER_LEVEL = 4
# Small enough for a lookup's working arrays to stay in the CPU cache.
_LOOKUP_BATCH_SIZE = 1 << 14


class TrieLevel(NamedTuple):
    """Sorted n-grams of one order, with each one's parent node, last word and quantized codes."""

    parents: np.ndarray
    words: np.ndarray
    shares: np.ndarray
    weights: np.ndarray


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Map probabilities in (0, 1] to the codes of the nearest ``PROBABILITIES`` entries."""
    steps = np.rint(_STEPS_PER_ROOT_BIT * np.sqrt(-np.log2(probabilities)))
    return np.minimum(steps, IMPOSSIBLE - 1).astype(np.uint8)


def serialize(levels: Iterable[TrieLevel]) -> bytes:
    """Serialize a trie. The first level needs no ``shares`` and the last needs no ``weights``."""
    arrays, num_contexts = [], 1
    for parents, words, prob_codes, backoff_codes in levels:
        pointers = sizes_to_offsets(np.bincount(parents, minlength=num_contexts))
        offsets = run_offsets(parents)
        bases = sizes_to_offsets(words[offsets[1:] - 1] + 1)[:-1]
        monotonic_ids = np.append(0, np.repeat(bases, np.diff(offsets)) + words + 1)
        arrays += [
            *map(elias_fano.encode, (pointers, monotonic_ids)),
            bytes(prob_codes),
            bytes(backoff_codes),
        ]
        num_contexts = len(words)
    sizes = np.array([*map(len, arrays), len(arrays)], "<i8")
    return b"".join([*arrays, sizes.tobytes(), _MAGIC_BYTES])


def make_unseen_result(ngrams: np.ndarray) -> np.ndarray:
    """Return the ``NgramTrie.look_up`` result for n-grams whose first word is not in the trie."""
    order, num_ngrams = ngrams.shape
    return np.tile(
        np.array([IMPOSSIBLE, CERTAIN], np.uint8)[:, None, None],
        (1, order - 1, num_ngrams),
    )


class NgramTrie:
    """A zero-copy view of the serialized trie at the end of a buffer. Nothing is decoded up front."""

    def __init__(self, buffer: bytes | memoryview):
        data = np.frombuffer(buffer, np.uint8)
        if data[-8:].tobytes() != _MAGIC_BYTES:
            raise ValueError("The buffer does not end with an n-gram trie.")
        footer_start = len(data) - 16 - 8 * int(data[-16:-8].view("<i8")[0])
        offsets = sizes_to_offsets(data[footer_start:-16].view("<i8"))
        arrays = iter(
            np.split(data[footer_start - offsets[-1] : footer_start], offsets[1:-1])
        )
        self._levels = [
            (EliasFano(pointers), EliasFano(words), prob_codes, backoff_codes)
            for pointers, words, prob_codes, backoff_codes in zip(
                *[arrays] * _ARRAYS_PER_LEVEL
            )
        ]

    def look_up(self, ngrams: np.ndarray) -> np.ndarray:
        """Look up n-grams given as a table of word ids. Return codes of shape (2, n - 1, n-grams).

        Index 0 holds the discounted probabilities for prefixes of 2 to n words, and index 1 the
        backoff weights for prefixes of 1 to n - 1 words. Adjacent n-grams with a common prefix
        share a search, so sorted input is fastest.
        """
        codes = make_unseen_result(ngrams)
        for start in range(0, ngrams.shape[1], _LOOKUP_BATCH_SIZE):
            batch_slice = slice(start, start + _LOOKUP_BATCH_SIZE)
            self._descend(ngrams[:, batch_slice], *codes[:, :, batch_slice])
        return codes

    def _descend(
        self,
        ngrams: np.ndarray,
        out_prob_codes: np.ndarray,
        out_backoff_codes: np.ndarray,
    ) -> None:
        rows = np.arange(ngrams.shape[1])
        nodes = np.zeros_like(rows)
        for depth, (pointers, words, prob_codes, backoff_codes) in enumerate(
            self._levels
        ):
            query_ids = ngrams[depth, rows]
            offsets = run_offsets(nodes, query_ids)
            contexts = nodes[offsets[:-1]]
            positions, is_match = words.successor(
                words[pointers[contexts]] + query_ids[offsets[:-1]] + 1
            )
            children = np.where(
                is_match & (positions <= pointers[contexts + 1]), positions - 1, -1
            )
            nodes = np.repeat(children, np.diff(offsets))
            rows, nodes = rows[nodes >= 0], nodes[nodes >= 0]
            if depth > 0:
                out_prob_codes[depth - 1, rows] = prob_codes[nodes]
            if depth < len(out_backoff_codes):
                out_backoff_codes[depth, rows] = backoff_codes[nodes]
