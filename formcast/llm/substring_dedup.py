"""Exact substring deduplication across a corpus, using one FM-index per shard.

A *window* is a fixed number of consecutive words. It is repeated if the same words also start
earlier: in a document with a smaller id, or earlier in the same document. All words covered by a
repeated window are removed. Matching runs on the original input, so the first occurrence is kept.

Querying every shard with every document would be quadratic. Instead, text is routed to the one
shard that holds all of its possible matches:

1. Each window gets an *anchor*, a hash shared by equal windows. A window with a unique anchor
   cannot be repeated, which filters out most of the corpus.
2. One occurrence of each anchor is chosen as its *host*, which is the partition key for sharding.
   Adjacent windows usually share a host, so they are shuffled as one *segment* of text (an element
   of the ``stretches`` column).
3. Each shard indexes its distinct segments and queries the index with all of its segments. Windows
   whose matching statistic reaches the window length are emitted as intervals.
4. A skewed host is salted across several shards. Each shard emits its first occurrence of every
   window, and only the earliest of those across all shards is kept.

Hashes are only used for routing; matching compares the actual words.

Null text has no words. Null ids sort last, and different texts with the same id are ordered by
their hash. Rows with the same id and text count as one document, and each of them gets that
document's result. Empty input produces empty output.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    element_at,
    explode,
    flatten,
    floor,
    lit,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from formcast.functions.arrays import let, runs
from formcast.llm.batches import (
    Batches,
    split_batches,
    map_batches,
    map_groups,
    sizes_to_offsets,
    get_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from formcast.llm.corpus import WHITESPACE_PATTERN, WORD_PATTERN, text_or_empty, words
from formcast.llm.fm_index import FMIndex
from formcast.llm.word_windows import TokenizedTexts
from formcast.operators.joins import lookup_join
from formcast.sources.scratch import materialize, materialize_with_cleanup

WINDOW_WORDS = 20
SHARD_WORDS = 400_000

_ANCHOR_WORDS = 8
# Segments are searched in lockstep, so long ones are split to limit the number of iterations.
_SEGMENT_WINDOWS = 256
# Long documents are split into buckets of this many words, each with its own host key.
_BUCKET_WORDS = 2048
_BUCKETS_PER_SHARD = 4
# Rows that occur more than this many times are deduplicated before the search.
_MAX_REPEATS = 64

# Composite key that identifies and orders documents. These columns are never null.
_DOCUMENT_KEYS = ["unnumbered", "number", "text_hash"]
_LOCATION_SCHEMA = (
    "unnumbered boolean, number long, text_hash long, start int, windows int"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_words``, ``n_removed`` and ``spans`` per row.

    Each span is a zero-based word range ``[start, end)``. Words are removed together with their
    trailing whitespace. ``shard_words`` bounds memory per task and does not affect the result.
    """
    if window < 1:
        raise ValueError("A window must have at least one word.")
    texts = docs.select(
        col("doc_id").isNull().alias("unnumbered"),
        coalesce(col("doc_id").cast("long"), lit(0)).alias("number"),
        xxhash64(text_or_empty()).alias("text_hash"),
        text_or_empty().alias("text"),
    )
    search_texts = _deduplicate_frequent_rows(texts)
    shard_assignments = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _assign_shards(
            _find_candidate_segments(search_texts, window), window, shard_words
        ),
    )
    # With no hot keys, both joins partition the same texts by the same keys and reuse one shuffle.
    segments = map_batches(
        lookup_join(search_texts, shard_assignments, _DOCUMENT_KEYS, "inner"),
        partial(_extract_segments, window),
        f"{_LOCATION_SCHEMA}, shard long, divided boolean, text binary",
    )
    shard_results = map_groups(
        segments,
        "shard",
        partial(_search_shard, window),
        f"{_LOCATION_SCHEMA}, first_seen binary",
    )
    spans = coalesce("spans", array())
    n_removed = aggregate(
        spans, lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return lookup_join(
        texts,
        _merge_into_spans(_collect_repeated_windows(shard_results), window),
        _DOCUMENT_KEYS,
    ).select(
        when(~col("unnumbered"), col("number")).alias("doc_id"),
        when(size(spans) > 0, _remove_spans(spans))
        .otherwise(col("text"))
        .alias("text"),
        regexp_count("text", lit(WORD_PATTERN)).cast("long").alias("n_words"),
        n_removed.cast("long").alias("n_removed"),
        spans.alias("spans"),
    )


def _deduplicate_frequent_rows(texts: DataFrame) -> DataFrame:
    """Deduplicate heavily repeated rows, whose segments would otherwise skew a single shard."""
    counts = texts.groupBy(_DOCUMENT_KEYS).count()
    hot_keys = materialize(
        counts.filter(col("count") > _MAX_REPEATS).select(_DOCUMENT_KEYS)
    )
    if hot_keys.isEmpty():
        return texts
    distinct_hot_rows = lookup_join(texts, hot_keys, _DOCUMENT_KEYS, "semi").distinct()
    return lookup_join(texts, hot_keys, _DOCUMENT_KEYS, "anti").union(
        materialize(distinct_hot_rows)
    )


def _find_candidate_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return the runs of windows whose anchors occur more than once, each with its ``host``."""
    schema = f"{_LOCATION_SCHEMA}, anchor long, recurs boolean"
    anchors = materialize(
        map_batches(texts, partial(_find_anchor_runs, window), schema)
    )
    hosts = (
        anchors.groupBy("anchor")
        .agg(
            F.min(F.hash(*_DOCUMENT_KEYS, floor(col("start") / _BUCKET_WORDS))).alias(
                "host"
            ),
            F.sum(1 + col("recurs").cast("int")).alias("places"),
        )
        .filter(col("places") > 1)
    )

    def starts_new_segment(prev: Column, curr: Column) -> Column:
        has_gap = prev["start"] + prev["windows"] < curr["start"]
        return (
            has_gap
            | (prev["host"] != curr["host"])
            | (curr["start"] % _SEGMENT_WINDOWS == 0)
        )

    sorted_runs = sort_array(collect_set(struct("start", "windows", "host"))).alias(
        "runs"
    )
    first = col("runs")[0]
    last = element_at("runs", -1)
    return materialize(
        lookup_join(anchors, hosts, ["anchor"], "inner")
        .groupBy(_DOCUMENT_KEYS)
        .agg(sorted_runs)
        .withColumn("runs", explode(runs(col("runs"), starts_new_segment)))
        .select(
            *_DOCUMENT_KEYS,
            first["start"].alias("start"),
            (last["start"] + last["windows"] - first["start"]).alias("windows"),
            first["host"].alias("host"),
        )
    )


def _assign_shards(stretches: DataFrame, window: int, shard_words: int) -> DataFrame:
    """Assign segments to shards and collect them per document. ``divided`` flags salted hosts."""
    total_words = F.sum(col("windows") + window - 1)
    num_shards = math.ceil((stretches.agg(total_words).first()[0] or 1) / shard_words)
    num_salts = ceil(total_words * _BUCKETS_PER_SHARD / shard_words).alias("parts")
    salt = pmod(xxhash64(*_DOCUMENT_KEYS, "start"), col("parts"))
    shard = pmod(xxhash64("host", salt), lit(num_shards)).alias("shard")
    assignment = struct("start", "windows", shard, (col("parts") > 1).alias("divided"))
    return (
        lookup_join(
            stretches, stretches.groupBy("host").agg(num_salts), ["host"], "inner"
        )
        .groupBy(_DOCUMENT_KEYS)
        .agg(collect_list(assignment).alias("stretches"))
    )


def _collect_repeated_windows(shard_results: DataFrame) -> DataFrame:
    """Return the repeats found within shards, plus all but the earliest occurrence across shards.

    A shard emits at most one first occurrence per window, so the number of shards bounds each group.
    """
    is_known_repeat = col("first_seen").isNull()
    null_key_salt = when(is_known_repeat, xxhash64(*_DOCUMENT_KEYS, "start"))
    by_words = Window.partitionBy(
        words(col("first_seen").cast("string")), null_key_salt
    )
    occurrence_rank = row_number().over(by_words.orderBy(*_DOCUMENT_KEYS, "start"))
    return shard_results.withColumn("sighting", occurrence_rank).filter(
        is_known_repeat | (col("sighting") > 1)
    )


def _merge_into_spans(repeated_windows: DataFrame, window: int) -> DataFrame:
    """Merge each document's repeated windows into sorted, disjoint word spans."""

    def merge_group(group: Column) -> Column:
        start = group[0]["start"]
        end = element_at(group, -1)["end"]
        return struct(start.alias("start"), end.alias("end"))

    span = struct("start", (col("start") + col("windows") + window - 1).alias("end"))
    contiguous_groups = runs(
        col("spans"), lambda prev, curr: prev["end"] < curr["start"]
    )
    doc_spans = repeated_windows.groupBy(_DOCUMENT_KEYS).agg(
        sort_array(collect_list(span)).alias("spans")
    )
    return doc_spans.withColumn("spans", transform(contiguous_groups, merge_group))


def _remove_spans(spans: Column) -> Column:
    """Return ``text`` with the words covered by ``spans`` removed."""

    def concat_remaining(tokens: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(tokens))
        remaining = zip_with(
            starts, ends, lambda start, end: F.slice(tokens, start + 1, end - start)
        )
        return concat_ws(
            "", regexp_extract("text", f"^{WHITESPACE_PATTERN}*", 0), flatten(remaining)
        )

    return let(
        regexp_extract_all("text", lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0),
        concat_remaining,
    )


def _find_anchor_runs(window: int, batches: Batches) -> Batches:
    """Yield one row per run of adjacent windows with the same anchor.

    ``recurs`` flags anchors that reappear within a run, as in periodic text. The windows of such a
    run may duplicate each other.
    """
    for batch in split_batches(batches, "text"):
        tokenized = TokenizedTexts(batch["text"])
        window_starts, row_idx = tokenized.windows(window)
        anchors, is_new_anchor = tokenized.anchors(
            window_starts, window, min(window, _ANCHOR_WORDS)
        )
        start = window_starts - tokenized.offsets[row_idx]
        run_bounds = run_offsets(row_idx, anchors, start // _SEGMENT_WINDOWS)
        run_starts = run_bounds[:-1]
        locations = _places(
            batch, row_idx[run_starts], start[run_starts], np.diff(run_bounds)
        )
        is_new_anchor[run_starts] = False
        recurs = np.logical_or.reduceat(is_new_anchor, run_starts)
        yield pa.record_batch(
            {**locations, "anchor": anchors[run_starts], "recurs": recurs}
        )


def _extract_segments(window: int, batches: Batches) -> Batches:
    """Yield one row per segment, including its text."""
    for batch in split_batches(batches, "text"):
        batch = _first_row_per_run(batch, _DOCUMENT_KEYS)
        tokenized = TokenizedTexts(batch["text"])
        row_idx = offsets_to_segment_ids(get_offsets(batch["stretches"]))
        start, window_counts, shard, is_salted = map(
            np.asarray, batch["stretches"].flatten().flatten()
        )
        text = tokenized.passages(
            tokenized.offsets[row_idx] + start, window_counts + window - 1
        )
        locations = _places(batch, row_idx, start, window_counts)
        yield pa.record_batch(
            {**locations, "shard": shard, "divided": is_salted, "text": text}
        )


def _search_shard(window: int, stretches: pa.Table) -> pa.Table:
    """Return a shard's intervals of repeated windows, plus first occurrences for salted hosts."""
    sort_keys = [*_DOCUMENT_KEYS, "start"]
    sorted_segments = stretches.sort_by(
        [(name, "ascending") for name in sort_keys]
    ).combine_chunks()
    batch = _first_row_per_run(sorted_segments.to_batches()[0], sort_keys)
    tokenized = TokenizedTexts(batch["text"])
    window_starts, row_idx = tokenized.windows(window)
    is_repeat = (
        _longest_previous_matches(batch["text"], tokenized, window)[window_starts]
        == window
    )
    start = (
        batch["start"].to_numpy()[row_idx] + window_starts - tokenized.offsets[row_idx]
    )

    bounds = run_offsets(row_idx, is_repeat)
    run_starts = bounds[:-1][is_repeat[bounds[:-1]]]
    run_lengths = np.diff(bounds)[is_repeat[bounds[:-1]]]
    intervals = _places(batch, row_idx[run_starts], start[run_starts], run_lengths)
    intervals["first_seen"] = pa.nulls(len(run_starts), pa.binary())

    new_idx = np.flatnonzero(~is_repeat & np.asarray(batch["divided"])[row_idx])
    first_occurrences = _places(
        batch, row_idx[new_idx], start[new_idx], np.ones_like(new_idx)
    )
    first_occurrences["first_seen"] = tokenized.passages(window_starts[new_idx], window)
    return pa.concat_tables([pa.table(intervals), pa.table(first_occurrences)])


def _longest_previous_matches(
    texts: pa.Array, tokenized: TokenizedTexts, max_length: int
) -> np.ndarray:
    """Return, per word position, the length of the longest match starting earlier in ``texts``."""
    symbols, alphabet_size = tokenized.symbols()
    text_codes = texts.dictionary_encode().indices.to_numpy()
    first_rows = np.unique(text_codes, return_index=True)[1]
    sizes = np.diff(tokenized.offsets)[first_rows]
    offsets = sizes_to_offsets(sizes)
    index = FMIndex(
        symbols[concat_ranges(tokenized.offsets[first_rows], sizes)],
        offsets,
        alphabet_size,
        max_length,
    )
    is_duplicate = first_rows[text_codes] != np.arange(len(texts))
    return index.matching_statistics(
        symbols, tokenized.offsets, offsets[text_codes] + is_duplicate
    )


def _places(
    batch: pa.RecordBatch,
    row_idx: np.ndarray,
    starts: np.ndarray,
    window_counts: np.ndarray,
) -> dict[str, pa.Array]:
    columns = {name: batch[name].take(row_idx) for name in _DOCUMENT_KEYS}
    return columns | {
        "start": starts.astype(np.int32),
        "windows": window_counts.astype(np.int32),
    }


def _first_row_per_run(batch: pa.RecordBatch, key_columns: list[str]) -> pa.RecordBatch:
    return batch.take(
        run_offsets(*(np.asarray(batch[name]) for name in key_columns))[:-1]
    )
