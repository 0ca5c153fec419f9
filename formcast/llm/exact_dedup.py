"""Exact deduplication with content-defined chunking, using only native Spark expressions.

Chunk boundaries depend on the content, so shared passages produce identical chunks. Each distinct
chunk gets an ID that is checked byte by byte for hash collisions. Two texts are equal if and only
if their *recipes* (ordered lists of chunk IDs) are equal. For the collision check, a task shuffles
each distinct chunk at most once; documents are grouped and joined on their compact recipes.

Null text is treated as empty. Among duplicates, the largest ``doc_id`` is kept, and a null ID only
if the group has no other. Of fully identical rows, exactly one is kept. Empty input returns empty
output. Texts with invalid UTF-8 are also compared by their bytes. A very long text is chunked
within its row, using memory proportional to its size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat_ws,
    count,
    flatten,
    is_valid_utf8,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from formcast.functions.arrays import runs
from formcast.llm.corpus import (
    DOCUMENT_KEY_COLUMN,
    document_key,
    filter_documents_by_key,
    text_or_empty,
)
from formcast.operators.joins import lookup_join
from formcast.sources.scratch import materialize, materialize_with_cleanup

LINES_PER_CHUNK = 8
WORDS_PER_PHRASE = 32
_MAX_LINES_PER_CHUNK = 64
_LINE_PATTERN = r"[^\n]++\n?|\n"
_SENTENCE_PATTERN = r"[^.。]++[.。]?|[.。]"
# Letters and digits plus the next character. Ideographs are not space-delimited, so match singly.
_WORD_PATTERN = r"(?s)[\p{L}\p{N}&&\P{IsIdeographic}]{1,63}+.?|."
_MAX_LINE_LENGTH = 1024
_FIXED_LENGTH_PATTERN = f"(?s).{{1,{_MAX_LINE_LENGTH}}}+"


def chunks(text: Column) -> Column:
    """Split text into chunks that end at a line whose hash marks a boundary, or at the size limit.

    Long lines are split into sentences, and long sentences into phrases at word-hash boundaries.
    Each resulting segment is treated as a line.
    """

    def split_at_max_lines(lines: Column) -> Column:
        starts = sequence(lit(1), size(lines), lit(_MAX_LINES_PER_CHUNK))
        return transform(
            starts,
            lambda start: concat_ws("", F.slice(lines, start, _MAX_LINES_PER_CHUNK)),
        )

    def split_into_sentences(line: Column) -> Column:
        return _split_long_segments(
            _extract_matches(line, _SENTENCE_PATTERN), _split_into_phrases
        )

    lines = _split_long_segments(
        _extract_matches(text, _LINE_PATTERN), split_into_sentences
    )
    return flatten(
        transform(_chunk_by_hash(lines, LINES_PER_CHUNK), split_at_max_lines)
    )


def _split_into_phrases(sentence: Column) -> Column:
    word_groups = _chunk_by_hash(
        _extract_matches(sentence, _WORD_PATTERN), WORDS_PER_PHRASE
    )
    phrases = transform(word_groups, lambda words: concat_ws("", words))
    return _split_long_segments(
        phrases, lambda phrase: _extract_matches(phrase, _FIXED_LENGTH_PATTERN)
    )


def _split_long_segments(
    segments: Column, split_fn: Callable[[Column], Column]
) -> Column:
    def split_if_long(segment: Column) -> Column:
        return when(
            octet_length(segment) > _MAX_LINE_LENGTH, split_fn(segment)
        ).otherwise(array(segment))

    return flatten(transform(segments, split_if_long))


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _chunk_by_hash(items: Column, mean_size: int) -> Column:
    return runs(items, lambda item, _: xxhash64(item) % mean_size == 0)


def build_chunk_recipes(docs: DataFrame, hash_bits: int = 64) -> DataFrame:
    """Return the ``document_key`` and ``recipe`` of every row.

    A chunk's ID is its hash, plus a variant number if different chunks collide on that hash.
    Lowering ``hash_bits`` causes more collisions but never changes which texts compare equal.
    """

    def hash_chunk(chunk: Column) -> Column:
        return shiftright(xxhash64(chunk), 64 - hash_bits)

    # Regexes cannot distinguish malformed bytes, so hex-encode invalid UTF-8 before chunking.
    is_utf8 = is_valid_utf8(text_or_empty())
    text_chunks = chunks(
        when(is_utf8, text_or_empty()).otherwise(F.hex(text_or_empty()))
    )
    chunks_df = docs.select(
        document_key(), posexplode(text_chunks).alias("place", "chunk")
    )
    chunks_df = chunks_df.withColumn("hash", hash_chunk(col("chunk")))
    collisions_df = materialize(
        chunks_df.groupBy("hash")
        .agg(collect_set("chunk").alias("spellings"))
        .filter(size("spellings") > 1)
        .select("hash", posexplode(sort_array("spellings")).alias("variant", "chunk"))
    )
    hashes = transform(text_chunks, hash_chunk).alias("hashes")
    hashed_df = docs.select(document_key(), is_utf8.alias("is_utf8"), hashes)
    if collisions_df.isEmpty():
        return hashed_df.select(
            DOCUMENT_KEY_COLUMN, struct("is_utf8", "hashes").alias("recipe")
        )
    variants_df = (
        chunks_df.join(collisions_df, ["hash", "chunk"])
        .groupBy(DOCUMENT_KEY_COLUMN)
        .agg(sort_array(collect_set(struct("place", "variant"))).alias("variants"))
    )
    return hashed_df.join(variants_df, DOCUMENT_KEY_COLUMN, "left").select(
        DOCUMENT_KEY_COLUMN, struct("is_utf8", "hashes", "variants").alias("recipe")
    )


def find_exact_duplicates(docs: DataFrame, hash_bits: int = 64) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``document_key`` for every row.

    Groups are partially aggregated before the shuffle, and AQE splits skewed groups in the join.
    """
    recipes_df = materialize_with_cleanup(
        docs.sparkSession,
        lambda: build_chunk_recipes(docs, hash_bits).withColumn(
            "row", monotonically_increasing_id()
        ),
    ).withColumn("doc_id", col(DOCUMENT_KEY_COLUMN)["doc_id"])
    groups_df = recipes_df.groupBy("recipe").agg(
        F.max(struct("doc_id", "row")).alias("keeper"), count("*").alias("group_size")
    )
    return lookup_join(recipes_df, groups_df, ["recipe"], nulls_match=True).select(
        "doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("row") == col("keeper.row")).alias("kept"),
        DOCUMENT_KEY_COLUMN,
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row per distinct text, preserving all columns."""
    flags_df = materialize_with_cleanup(
        docs.sparkSession,
        lambda: find_exact_duplicates(docs).select(DOCUMENT_KEY_COLUMN, "kept"),
    )
    return filter_documents_by_key(
        docs, flags_df.filter("kept"), flags_df.filter(~col("kept"))
    )
