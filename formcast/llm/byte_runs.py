"""Vectorized tokenization of text batches into lowercase words or terms."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa

from formcast.llm.batches import as_binary, get_bytes_and_offsets, sizes_to_offsets

_LOWER_CASE = bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode())


def tokenize_lowercase(
    texts: pa.Array, separators: bytes
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on separator bytes, returning the tokens and each text's offset into them.

    A token is a maximal run of non-separator bytes. Only ASCII A to Z are lowercased.
    """
    data, offsets = get_bytes_and_offsets(texts)
    raw_bytes = data.tobytes()
    in_token = np.frombuffer(
        raw_bytes.translate(bytes(b not in separators for b in range(256))), bool
    )
    is_continuation = np.zeros(len(raw_bytes) + 1, bool)
    is_continuation[1:-1] = in_token[1:] & in_token[:-1]
    is_continuation[offsets] = False
    token_starts = np.flatnonzero(in_token & ~is_continuation[:-1])
    token_ends = np.flatnonzero(in_token & ~is_continuation[1:])
    token_bytes = np.frombuffer(raw_bytes.translate(_LOWER_CASE, separators), np.uint8)
    tokens = as_binary(token_bytes, sizes_to_offsets(token_ends + 1 - token_starts))
    return tokens.dictionary_encode(), np.searchsorted(token_starts, offsets)
