"""Byte-level BPE encoding and decoding from a rank file, matching tiktoken's output.

Every function maps rows one to one, without a shuffle. A null text is treated as empty and has no
tokens; invalid UTF-8 is replaced with U+FFFD. Null ids and duplicate rows pass through, and empty
input produces empty output. Special token strings such as ``<|endoftext|>`` are plain text.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, make_valid_utf8

from formcast.llm.batches import (
    Batches,
    as_binary,
    as_lists,
    split_batches,
    get_bytes_and_offsets,
    concat_lists,
    map_batches,
    sizes_to_offsets,
    get_offsets,
)
from formcast.llm.corpus import select_id_and_text
from formcast.llm.merge_tree import MergeRules
from formcast.llm.pieces import pretokenize
from formcast.llm.word_cache import WordCache

# Each step allocates temporary arrays tens of times its input size, so each has its own limit.
_TEXT_BYTES_AT_ONCE = 4 << 20
_WORD_BYTES_AT_ONCE = 1 << 18
_IDS_AT_ONCE = 1 << 18


class Vocabulary:
    """A mapping from byte strings to ranks, which serve as token ids. Must cover all 256 bytes."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must rank every single byte.")
        self.ranks = dict(ranks)

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Load a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    def __reduce__(self):
        """Pickle only the ranks; each worker builds its own lookup tables and cache once."""
        return type(self), (self.ranks,)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        return self._cache.encode(texts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes. Raises on ids outside the vocabulary."""
        tokens = self._tokens.take(ids.flatten())
        if tokens.null_count:
            raise IndexError("Some token ids are null or not in the vocabulary.")
        data, offsets = get_bytes_and_offsets(tokens)
        return as_binary(data, offsets[get_offsets(ids)])

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_rank = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )

    @cached_property
    def _rules(self) -> MergeRules:
        return MergeRules(self.ranks)

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words)

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        batches = split_batches(
            [pa.record_batch({"word": words})], "word", _WORD_BYTES_AT_ONCE
        )
        chunks = [self._split_and_merge(batch["word"]) for batch in batches]
        return pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()

    def _split_and_merge(self, words: pa.StringArray) -> pa.ListArray:
        """Pretokenize the words and apply BPE merges to each piece.

        A piece that is in the vocabulary becomes one token, even if merging would not produce it.
        """
        matches = pretokenize(words)
        pieces = pa.array(
            list(chain.from_iterable(matches)), pa.binary()
        ).dictionary_encode()
        exact_ids = pc.index_in(pieces.dictionary, self._tokens)
        exact_id_lists = as_lists(exact_ids.fill_null(0), np.arange(len(exact_ids) + 1))
        ids = pc.if_else(
            exact_ids.is_valid(), exact_id_lists, self._rules.merge(pieces.dictionary)
        )
        return concat_lists(
            ids.take(pieces.indices),
            sizes_to_offsets(np.fromiter(map(len, matches), int)),
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each text, returning ``doc_id`` and its token ``ids``.

    ``with_decoded`` adds a ``decoded`` column with the bytes that the ids decode to. This allows
    a round-trip check without sending the ids through Python a second time.
    """
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_partition(batches: Batches) -> Batches:
        encoded_batches = (
            pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": vocab_bc.value.encode(batch["text"])}
            )
            for batch in split_batches(batches, "text", _TEXT_BYTES_AT_ONCE)
        )
        for batch in split_batches(encoded_batches, "ids", _IDS_AT_ONCE):
            if with_decoded:
                batch = batch.append_column(
                    "decoded", vocab_bc.value.decode(batch["ids"])
                )
            yield batch

    texts_df = select_id_and_text(docs).withColumn("text", make_valid_utf8("text"))
    schema = "doc_id long, ids array<int>" + (
        ", decoded binary" if with_decoded else ""
    )
    return map_batches(texts_df, encode_partition, schema)


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``decoded``. Null is treated as empty."""
    vocab_bc = encoded_df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_partition(batches: Batches) -> Batches:
        for batch in split_batches(batches, "ids"):
            decoded = vocab_bc.value.decode(batch["ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    ids = coalesce(col("ids").cast("array<int>"), array())
    ids_df = encoded_df.select(
        col("doc_id").cast("long").alias("doc_id"), ids.alias("ids")
    )
    return map_batches(ids_df, decode_partition, "doc_id long, decoded binary")
