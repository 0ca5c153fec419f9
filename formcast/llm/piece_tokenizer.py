"""Tokenize Arrow batches with SentencePiece models that prepend a space to each text."""

from __future__ import annotations

from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from formcast.llm.batches import as_binary, split_batches, get_bytes_and_offsets
from formcast.llm.word_cache import EncodeFn, WordCache, find_word_boundaries

# The symbol SentencePiece uses to represent a space.
_SPACE_MARKER = "▁"
_BYTES_PER_CALL = 1 << 18


class SentencePieceTokenizer:
    """A tokenizer that adds no special tokens. Input texts must already have their leading space."""

    def __init__(self, model_proto: bytes):
        self._definition = model_proto

    @classmethod
    def from_file(cls, path: str) -> SentencePieceTokenizer:
        """Load a ``.model`` file. Executors do not need access to it."""
        return cls(Path(path).read_bytes())

    def __reduce__(self):
        """Pickle only the serialized model; each worker builds its own tokenizer and cache once."""
        return type(self), (self._definition,)

    @cached_property
    def token_bytes(self) -> pa.BinaryArray:
        """The decoded bytes of each piece, indexed by token id."""

        def decode_piece(token_id: int) -> bytes:
            piece = self._library.id_to_piece(token_id)
            if self._library.is_byte(token_id):
                return bytes([int(piece.strip("<>"), 16)])
            return piece.replace(_SPACE_MARKER, " ").encode()

        return pa.array(
            map(decode_piece, range(self._library.get_piece_size())), pa.binary()
        )

    @cached_property
    def encode(self) -> EncodeFn:
        """A function that encodes space-prefixed texts as lists of token ids, word by word."""
        return WordCache(self._encode_each, cut=self.cut_into_words).encode

    def cut_into_words(self, texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
        """Split texts into words that both this model and byte-level BPE encode independently.

        Return the words and each text's offset into them. Each word is a space followed by at
        least one character. Texts are left unsplit if the model has pieces that span from a word
        into the following space.
        """
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = (
            find_word_boundaries(data)
            & np.append(data == ord(" "), False)
            & self._ends_with_words
        )
        is_boundary[offsets[1:] - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return as_binary(data, boundaries).view(pa.string()), np.searchsorted(
            boundaries, offsets
        )

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition)

    @cached_property
    def _ends_with_words(self) -> bool:
        return not any(
            b" " in piece.lstrip(b" ") for piece in self.token_bytes.to_pylist()
        )

    def _encode_each(self, words: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], pa.list_(pa.int32()))]
        for batch in split_batches(
            [pa.record_batch({"word": words})], "word", _BYTES_PER_CALL
        ):
            unprefixed_words = (
                pc.utf8_slice_codeunits(batch["word"], 1).to_numpy(False).tolist()
            )
            chunks.append(
                pa.array(
                    self._library.encode(unprefixed_words, num_threads=1),
                    chunks[0].type,
                )
            )
        return pa.concat_arrays(chunks)
