"""Apply Hugging Face ``tokenizers`` to Arrow batches."""

from __future__ import annotations

import json
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from formcast.llm.batches import (
    as_binary,
    as_lists,
    split_batches,
    get_bytes_and_offsets,
    sizes_to_offsets,
)
from formcast.llm.word_cache import EncodeFn, WordCache, find_word_boundaries

# Limit the input per call: the library holds on the order of 100 bytes per token until it returns.
_BYTES_PER_CALL = 1 << 18
_WORDS_PER_TEXT = 64


class JsonTokenizer:
    """A tokenizer that adds no special tokens and encodes special-token strings as plain text."""

    def __init__(self, definition: str):
        self._definition = definition

    @classmethod
    def from_file(cls, path: str) -> JsonTokenizer:
        """Load a ``tokenizer.json`` file. Executors do not need access to the path."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def __reduce__(self):
        """Pickle only the definition; each worker builds its own tokenizer and cache once."""
        return type(self), (self._definition,)

    @property
    def largest_id(self) -> int:
        """The highest token ID in the vocabulary."""
        return len(self._token_lengths) - 1

    @cached_property
    def token_bytes(self) -> pa.BinaryArray:
        """The raw bytes of each token in a byte-level vocabulary, indexed by token ID."""
        if not self._is_plain_byte_level():
            raise ValueError(
                "Only the tokens of a plain byte-level tokenizer spell bytes."
            )
        # Printable bytes map to themselves; the rest map to consecutive code points from U+0100.
        printable = set(map(ord, ByteLevel.alphabet()))
        code_point_to_byte = dict(
            enumerate((byte for byte in range(256) if byte not in printable), start=256)
        )
        tokens = map(self._library.id_to_token, range(self.largest_id + 1))
        return pa.array(
            [
                (token or "").translate(code_point_to_byte).encode("latin-1")
                for token in tokens
            ]
        )

    @cached_property
    def encode(self) -> EncodeFn:
        """A function encoding texts as token IDs, cached per word when that gives the same result."""
        if self._is_plain_byte_level():
            return WordCache(self._encode_words).encode
        return self._encode_each

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_lengths(self) -> np.ndarray:
        """Token lengths indexed by ID. In a byte-level vocabulary, one character is one byte."""
        vocabulary = self._library.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, int)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths

    def _is_plain_byte_level(self) -> bool:
        """Check that the standard ByteLevel regex is used and tokens map exactly to input bytes."""
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
        )
        return (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(model.get(option) for option in unsupported_options)
            and all(char in model["vocab"] for char in ByteLevel.alphabet())
            and all(token["special"] for token in config["added_tokens"])
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in concatenated groups, which halves the cost, then split the IDs by word."""
        data, offsets = get_bytes_and_offsets(words)
        is_text_start = ~find_word_boundaries(data)[offsets]
        is_text_start[::_WORDS_PER_TEXT] = True
        ids = self._encode_each(
            as_binary(data, offsets[is_text_start]).view(pa.string())
        ).flatten()
        return as_lists(
            ids, np.searchsorted(sizes_to_offsets(self._token_lengths[ids]), offsets)
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        id_arrays = [pa.array([], pa.list_(pa.int32()))]
        for batch in split_batches(
            [pa.record_batch({"text": texts})], "text", _BYTES_PER_CALL
        ):
            encodings = self._library.encode_batch_fast(
                batch[0].to_pylist(), add_special_tokens=False
            )
            id_arrays.append(
                pa.array([encoding.ids for encoding in encodings], id_arrays[0].type)
            )
        return pa.concat_arrays(id_arrays)
