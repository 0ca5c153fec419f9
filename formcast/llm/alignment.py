"""Align two tokenizers over a corpus, for distillation and vocabulary transfer.

Tokenizer A is byte-level BPE and tokenizer B is a SentencePiece model; both receive the text with
a leading space. Neither has tokens that cross word boundaries, so each distinct word in a batch is
encoded and aligned once, and texts are reassembled from their words. Alignment needs no shuffle.

A text has no tokens if it is null, empty or malformed UTF-8, or if either tokenization does not
round-trip to the original bytes, as with U+2581. Special token strings are treated as plain text.
Duplicate rows count as separate documents, other columns are ignored, and empty input produces
empty output. Very long texts are aligned in passages split at word boundaries, so only the text
and its result are held in memory in full.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    concat,
    count,
    explode,
    inline,
    is_valid_utf8,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
)

from formcast.llm.batches import (
    BATCH_BYTES,
    Batches,
    as_binary,
    as_lists,
    split_batches,
    concat_lists,
    map_batches,
    sizes_to_offsets,
    get_offsets,
    as_single_list,
    offsets_to_segment_ids,
    run_offsets,
)
from formcast.llm.json_tokenizer import JsonTokenizer
from formcast.llm.piece_tokenizer import SentencePieceTokenizer
from formcast.llm.token_groups import TokenGroups
from formcast.operators.joins import lookup_join
from formcast.sources.scratch import materialize_large_rows

# A pair of ids is packed into one integer, with B's id in this many low bits.
ID_BITS = 20
# Each pair takes 17 bytes. Above this limit, fall back to a join.
MAX_BROADCAST_PAIRS = 4_000_000

_WORDS_PER_STEP = 1 << 17
_PAIRS_PER_STEP = 1 << 20
_ALIGNMENT_SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "pairs array<long>, repeats array<int>"
)
_DETAILS_SCHEMA = (
    "a_ids array<int>, b_ids array<int>, "
    "group_starts array<struct<a: int, b: int>>, links array<struct<a: int, b: int>>"
)


@dataclass(frozen=True)
class TokenizerPair:
    """The two tokenizers to align."""

    a: JsonTokenizer
    b: SentencePieceTokenizer

    def __post_init__(self) -> None:
        if max(len(self.a.token_bytes), len(self.b.token_bytes)) > 1 << ID_BITS:
            raise ValueError(f"A vocabulary may have at most {1 << ID_BITS} ids.")

    def groups(self, a_ids: pa.ListArray, b_ids: pa.ListArray) -> TokenGroups:
        """Align lists of token ids that decode to the same bytes."""
        return TokenGroups.of(a_ids, b_ids, *self._token_sizes)

    @cached_property
    def _token_sizes(self) -> list[np.ndarray]:
        return [
            np.diff(get_offsets(tokenizer.token_bytes))
            for tokenizer in (self.a, self.b)
        ]


def align_tokens(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    details: bool = False,
    passage_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id`` and the alignment between its two tokenizations.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and links. ``groups`` lists
    the ids as ``a1,a2|b1;a3|b2,b3``. ``pairs`` holds the distinct linked id pairs, and ``repeats``
    their link counts. ``details`` adds ``a_ids`` and ``b_ids``, plus ``group_starts`` and ``links``
    as indices into those arrays. About ``passage_bytes`` of text are aligned at a time, which
    bounds worker memory without affecting the result.
    """
    tokenizers_bc = docs.sparkSession.sparkContext.broadcast(tokenizers)

    def align_partition(batches: Batches) -> Batches:
        return _align_rows(batches, tokenizers_bc.value, details, passage_bytes)

    text = when(is_valid_utf8("text"), F.col("text")).otherwise("")
    prefixed_df = docs.select(F.col("doc_id").cast("long"), concat(lit(" "), text))
    schema = f"{_ALIGNMENT_SCHEMA}, {_DETAILS_SCHEMA}" if details else _ALIGNMENT_SCHEMA
    return map_batches(prefixed_df.toDF("doc_id", "text"), align_partition, schema)


def count_pairs(aligned_df: DataFrame) -> DataFrame:
    """Count the ``documents`` that contain each linked ``pair`` of ``a_id`` and ``b_id``.

    ``is_best`` flags the highest count for each A id, including ties. Each window partition has at
    most one row per B id.
    """
    max_documents = F.max("documents").over(Window.partitionBy("a_id"))
    id_cols = {
        "a_id": shiftright("pair", ID_BITS),
        "b_id": F.col("pair") % (1 << ID_BITS),
    }
    return (
        aligned_df.select(explode("pairs").alias("pair"))
        .groupBy("pair")
        .agg(count("*").alias("documents"))
        .withColumns({name: col.cast("int") for name, col in id_cols.items()})
        .withColumn("is_best", F.col("documents") == max_documents)
    )


def with_support(
    aligned_df: DataFrame,
    counts_df: DataFrame,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Replace ``pairs`` and ``repeats`` with support metrics from a materialized ``counts_df``.

    ``n_best`` counts the links whose pair is flagged ``is_best``, and ``count_sum`` sums the
    document count of each link's pair. Pairs missing from ``counts_df`` contribute zero.
    """
    counts_df = counts_df.select("pair", "is_best", "documents")
    if counts_df.count() > max_broadcast_pairs:
        return _join_support(aligned_df, counts_df)
    counts_bc = aligned_df.sparkSession.sparkContext.broadcast(
        counts_df.toArrow().to_pandas().set_index("pair")
    )

    def add_support(batches: Batches) -> Batches:
        counts_pdf: pd.DataFrame = counts_bc.value
        for batch in split_batches(batches, "pairs", _PAIRS_PER_STEP):
            indices = counts_pdf.index.get_indexer(batch["pairs"].flatten().to_numpy())
            matched = np.flatnonzero(indices >= 0)
            repeats = batch["repeats"].flatten().to_numpy()[matched]
            offsets = np.searchsorted(matched, get_offsets(batch["pairs"]))
            batch = batch.drop_columns(["pairs", "repeats"])
            for output_col, source_col in (
                ("n_best", "is_best"),
                ("count_sum", "documents"),
            ):
                weighted = counts_pdf[source_col].to_numpy()[indices[matched]] * repeats
                batch = batch.append_column(
                    output_col, pa.array(_segment_sums(weighted, offsets))
                )
            yield batch

    base_schema = aligned_df.drop("pairs", "repeats").schema.toDDL()
    return map_batches(
        aligned_df, add_support, f"{base_schema}, n_best long, count_sum long"
    )


def _join_support(aligned_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    indexed_df = materialize_large_rows(
        aligned_df.withColumn("_row", monotonically_increasing_id())
    )
    exploded_pairs = inline(arrays_zip("pairs", "repeats")).alias("pair", "repeats")
    totals_df = (
        lookup_join(
            indexed_df.select("_row", exploded_pairs), counts_df, ["pair"], "inner"
        )
        .groupBy("_row")
        .agg(
            F.sum(F.col("is_best").cast("long") * F.col("repeats")).alias("n_best"),
            F.sum(F.col("documents") * F.col("repeats")).alias("count_sum"),
        )
    )
    joined_df = (
        indexed_df.drop("pairs", "repeats").join(totals_df, "_row", "left").drop("_row")
    )
    return joined_df.fillna(0, ["n_best", "count_sum"])


def _align_rows(
    batches: Batches, tokenizers: TokenizerPair, details: bool, max_bytes: int
) -> Batches:
    for batch in split_batches(batches, "text", max_bytes):
        # After splitting, only the last text in a batch can exceed the size limit.
        num_short = len(batch) - (len(batch["text"][-1].as_buffer()) > max_bytes)
        if num_short:
            yield from _align_batch(batch[:num_short], tokenizers, details)
        if num_short < len(batch):
            yield _align_long_text(batch[num_short:], tokenizers, details, max_bytes)
        pa.default_memory_pool().release_unused()


def _align_long_text(
    row: pa.RecordBatch, tokenizers: TokenizerPair, details: bool, max_bytes: int
) -> pa.RecordBatch:
    def align_passage(text: pa.Array) -> pa.RecordBatch:
        return next(_align_batch(row.set_column(1, "text", text), tokenizers, details))

    parts = list(
        map(
            align_passage,
            _split_passages(row["text"][0].as_buffer(), tokenizers.b, max_bytes),
        )
    )
    all_round_trip = all(part["n_a"][0].as_py() for part in parts)
    return _concat_passages(parts) if all_round_trip else align_passage(pa.array([" "]))


def _split_passages(
    text: pa.Buffer, tokenizer: SentencePieceTokenizer, max_bytes: int
) -> Iterator[pa.StringArray]:
    """Yield passages of whole words up to ``max_bytes``. A longer word extends its passage."""

    def get_prefix(length: int) -> pa.StringArray:
        return as_binary(remaining[:length], np.array([0, length])).view(pa.string())

    remaining, limit = np.frombuffer(text, np.uint8), max_bytes
    while len(remaining) > limit:
        if last_word_start := get_offsets(
            tokenizer.cut_into_words(get_prefix(limit))[0]
        )[-2]:
            yield get_prefix(last_word_start)
            remaining, limit = remaining[last_word_start:], max_bytes
        else:
            limit *= 2
    yield get_prefix(len(remaining))


def _concat_passages(parts: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
    """Merge a text's per-passage results into one row. Groups and links never span passages."""
    table = pa.Table.from_batches(parts)

    def flatten_column(name: str) -> pa.Array:
        return pc.list_flatten(table[name]).combine_chunks()

    def shift_positions(name: str) -> pa.StructArray:
        positions = flatten_column(name)
        sizes = pc.list_value_length(table[name]).to_numpy()
        starts = {
            side: sizes_to_offsets(table[f"n_{side}"].to_numpy())[:-1] for side in "ab"
        }
        shifted = [
            positions.field(side).to_numpy() + starts[side].repeat(sizes)
            for side in starts
        ]
        return pa.StructArray.from_arrays(
            [side.astype(np.int32) for side in shifted], list(starts)
        )

    pairs, inverse = np.unique(flatten_column("pairs").to_numpy(), return_inverse=True)
    list_cols = {
        "pairs": pairs,
        "repeats": np.bincount(inverse, flatten_column("repeats")).astype(np.int32),
    }
    if "links" in table.column_names:
        list_cols |= {name: flatten_column(name) for name in ("a_ids", "b_ids")}
        list_cols |= {name: shift_positions(name) for name in ("group_starts", "links")}
    count_cols = ("n_a", "n_b", "n_groups", "n_links")
    return pa.record_batch(
        {
            "doc_id": parts[0]["doc_id"],
            **{name: [pc.sum(table[name]).as_py()] for name in count_cols},
            "groups": pc.binary_join_element_wise(*table["groups"].chunks, ";"),
            **{name: as_single_list(values) for name, values in list_cols.items()},
        }
    )


def _align_batch(
    batch: pa.RecordBatch, tokenizers: TokenizerPair, details: bool
) -> Batches:
    aligned_words, doc_words = _align_words(batch["text"], tokenizers)
    a_linked, b_linked = aligned_words.linked_ids()
    pairs = as_lists(
        a_linked.astype(np.int64) << ID_BITS | b_linked, aligned_words.link_offsets()
    )
    notation = aligned_words.notation()
    counts_per_word = {
        "n_a": np.diff(get_offsets(aligned_words.a_ids)),
        "n_b": np.diff(get_offsets(aligned_words.b_ids)),
        "n_groups": np.diff(aligned_words.group_offsets()),
        "n_links": np.diff(get_offsets(pairs)),
    }
    words_batch = pa.record_batch({"doc_id": batch["doc_id"], "words": doc_words})
    for chunk in split_batches([words_batch], "words", _WORDS_PER_STEP):
        word_indices, offsets = chunk["words"].flatten().to_numpy(), get_offsets(
            chunk["words"]
        )
        columns = {
            "doc_id": chunk["doc_id"],
            **{
                name: _segment_sums(counts[word_indices], offsets)
                for name, counts in counts_per_word.items()
            },
            "groups": pc.binary_join(
                as_lists(notation.take(word_indices), offsets), ";"
            ),
            **_distinct_pairs(concat_lists(pairs.take(word_indices), offsets)),
        }
        if details:
            ids = [
                concat_lists(side.take(word_indices), offsets)
                for side in (aligned_words.a_ids, aligned_words.b_ids)
            ]
            columns |= (
                dict(zip(("a_ids", "b_ids"), ids)) | tokenizers.groups(*ids).positions()
            )
        yield pa.record_batch(columns)


def _align_words(
    texts: pa.Array, tokenizers: TokenizerPair
) -> tuple[TokenGroups, pa.ListArray]:
    """Align the distinct words that round-trip through both tokenizers.

    Also returns each text as a list of indices into those words. The list is empty if any word in
    the text fails to round-trip.
    """
    all_words, offsets = tokenizers.b.cut_into_words(texts)
    dict_encoded = all_words.dictionary_encode()
    words = dict_encoded.dictionary
    word_indices = dict_encoded.indices.to_numpy()
    encodings, is_valid_word = [], np.ones(len(words), bool)
    for tokenizer in (tokenizers.a, tokenizers.b):
        encodings.append(ids := tokenizer.encode(words))
        pieces = as_lists(tokenizer.token_bytes.take(ids.flatten()), get_offsets(ids))
        is_valid_word &= pc.equal(
            pc.binary_join(pieces, b""), words.view(pa.binary())
        ).to_numpy(False)
    is_valid_text = np.logical_and.reduceat(is_valid_word[word_indices], offsets[:-1])
    valid_indices = (np.cumsum(is_valid_word) - 1)[
        word_indices[np.repeat(is_valid_text, np.diff(offsets))]
    ]
    aligned_words = tokenizers.groups(*(ids.filter(is_valid_word) for ids in encodings))
    return aligned_words, as_lists(
        valid_indices, sizes_to_offsets(np.diff(offsets) * is_valid_text)
    )


def _distinct_pairs(linked_pairs: pa.ListArray) -> dict[str, pa.ListArray]:
    offsets = get_offsets(linked_pairs)
    keys = np.sort(
        offsets_to_segment_ids(offsets) << 2 * ID_BITS
        | linked_pairs.flatten().to_numpy()
    )
    run_bounds = run_offsets(keys)
    text_offsets = np.searchsorted(run_bounds, offsets)
    return {
        "pairs": as_lists(keys[run_bounds[:-1]] & (1 << 2 * ID_BITS) - 1, text_offsets),
        "repeats": as_lists(np.diff(run_bounds).astype(np.int32), text_offsets),
    }


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(sizes_to_offsets(values)[offsets])
