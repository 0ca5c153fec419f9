"""Resample sources to target weights, with sampling balanced on word and document counts.

A source sampled at a rate of 2.3 emits every document twice, and a third time with probability
0.3. Independent Bernoulli sampling would miss the target by about the square root of the source
size. The cube method uses the same inclusion probabilities but misses by at most half a document.
If that still exceeds ``TOLERANCE`` (e.g. with one very long text), other documents compensate.

Each source is hash-partitioned into blocks that run the flight phase independently. Each block
leaves at most two documents undecided. These are repartitioned until the source fits in one block,
which runs the landing phase. No task processes more than a few blocks, regardless of source size.
The sample depends only on the rows and the seed, not on the input partitioning.

Null text has size 0, a null source is treated as a regular source, and duplicate rows are sampled
individually. A source with no positive weight or no words contributes no rows. Empty input
returns empty output.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from formcast.llm import cube
from formcast.llm.batches import map_groups
from formcast.llm.corpus import (
    DOCUMENT_KEY_COLUMN,
    WORD_PATTERN,
    document_key,
    replicate_documents,
    text_or_empty,
)
from formcast.llm.id_sieve import split_by_bloom_filter
from formcast.operators.joins import lookup_join
from formcast.operators.ordered import OrderedGroups
from formcast.session import estimate_task_count
from formcast.sources.scratch import materialize

MAX_REPEATS = 3
# Relative error allowed on a source's word target before its document count constraint is relaxed.
TOLERANCE = 0.01
BLOCK_DOCUMENTS = 4096
COPIES_PER_TASK = 4096

_UNIT_SCHEMA = "row long, lot long, source string, target double, size long, chance double, blocks long"


def measure_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``source`` and word count (``size``) for ``plan_mix``."""
    return materialize(
        docs.select(
            document_key("source"),
            col("source").cast("string").alias("source"),
            regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size"),
            monotonically_increasing_id().alias("row"),
        )
    )


def compute_source_targets(
    doc_sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: float = MAX_REPEATS,
) -> DataFrame:
    """Return each source's ``documents``, ``source_size`` and ``target`` word count.

    A budget of ``share`` times the total word count is allocated according to ``weights``, which
    has one ``weight`` per ``source``. Targets are capped at ``max_repeats`` times the source size,
    and the excess is redistributed by weight.
    """
    totals_df = doc_sizes.groupBy("source").agg(
        F.count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    # Decimal sums are exact, so targets do not depend on row order.
    decimal_weight = col("weight").cast("decimal(28, 14)")
    source_weights_df = (
        weights.filter(decimal_weight > 0)
        .groupBy("source")
        .agg(F.sum(decimal_weight).alias("weight"))
    )
    sources_df = materialize(
        lookup_join(totals_df, source_weights_df, ["source"], nulls_match=True)
    )
    cap = col("source_size") * float(max_repeats)

    words_per_weight = 0.0
    while True:
        allocation = coalesce(col("weight").cast("double") * words_per_weight, lit(0.0))
        total_words, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(when(cap <= allocation, col("source_size")).otherwise(0)),
            F.sum(when(cap > allocation, col("weight"))).cast("double"),
        ).first()
        next_estimate = (
            uncapped_weight
            and (share * total_words - max_repeats * capped_words) / uncapped_weight
        )
        if not next_estimate or next_estimate <= words_per_weight:
            return sources_df.withColumn("target", least(cap, allocation)).drop(
                "weight"
            )
        words_per_weight = next_estimate


def plan_mix(
    doc_sizes: DataFrame,
    targets: DataFrame,
    seed: int = 42,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return the number of ``copies`` to include in the mix for each row of ``doc_sizes``.

    The other columns are ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and
    ``document_key``.
    """
    if block_documents < 2 * cube.CONSTRAINTS:
        raise ValueError(
            "Blocks must be large enough to decide half of their documents."
        )
    numbered_df = OrderedGroups.of(
        doc_sizes, [DOCUMENT_KEY_COLUMN], ["row"]
    ).sum_before("repeat", lit(1))
    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    units_df = lookup_join(numbered_df, targets, ["source"], nulls_match=True).select(
        "row",
        xxhash64(DOCUMENT_KEY_COLUMN, "repeat", lit(seed)).alias("lot"),
        "source",
        "target",
        "size",
        (sampling_rate % 1).alias("chance"),
        ceil(col("documents") / block_documents).alias("blocks"),
    )
    sampled_df = reduce(
        DataFrame.union, _sample_by_level(units_df, block_documents)
    ).withColumn("extra", lit(1))
    copies = floor(sampling_rate) + coalesce("extra", lit(0))
    flagged_df = doc_sizes.join(sampled_df, "row", "left")
    return lookup_join(flagged_df, targets, ["source"], nulls_match=True).select(
        col(DOCUMENT_KEY_COLUMN)["doc_id"].alias("doc_id"),
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        DOCUMENT_KEY_COLUMN,
    )


def apply_mix(
    docs: DataFrame, plan: DataFrame, copies_per_task: int = COPIES_PER_TASK
) -> DataFrame:
    """Replicate each document as many times as the plan specifies, preserving all columns.

    Duplicate rows are shuffled as a single row, and hot keys are replicated across several tasks.
    A Bloom filter drops almost all unselected documents before the shuffle.
    """
    selected_df = plan.filter(col("copies") > 0)
    copies_df = materialize(
        selected_df.groupBy(DOCUMENT_KEY_COLUMN).agg(F.sum("copies").alias("copies"))
    )
    docs, _ = split_by_bloom_filter(
        docs, copies_df.select(col(DOCUMENT_KEY_COLUMN)["doc_id"].alias("doc_id"))
    )
    is_hot_key = col("copies") > copies_per_task
    max_copies = copies_df.agg(F.max("copies")).first()[0] or 0
    if max_copies <= copies_per_task:
        return replicate_documents(docs, copies_df, ["source"])
    num_tasks = estimate_task_count(docs.sparkSession, max_copies, copies_per_task)
    hot_docs_df = replicate_documents(
        docs, copies_df.filter(is_hot_key), ["source"], num_tasks
    )
    return replicate_documents(docs, copies_df.filter(~is_hot_key), ["source"]).union(
        hot_docs_df
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: float = MAX_REPEATS,
    seed: int = 42,
) -> DataFrame:
    """Resample documents so that each ``source`` contributes words in proportion to its ``weight``."""
    doc_sizes = measure_document_sizes(docs)
    targets = compute_source_targets(doc_sizes, weights, share, max_repeats)
    return apply_mix(docs, plan_mix(doc_sizes, targets, seed))


def _sample_by_level(units_df: DataFrame, block_documents: int) -> Iterator[DataFrame]:
    """Yield the rows sampled at each level until no undecided rows remain."""
    for level in count():
        block_id = pmod(xxhash64("lot", lit(level)), col("blocks"))
        assigned_df = units_df.withColumn(
            "block", struct("source", block_id.alias("number"))
        )
        updated_df = materialize(
            map_groups(
                assigned_df,
                "block",
                partial(_run_block_flight_phase, level),
                _UNIT_SCHEMA,
            )
        )
        yield updated_df.filter(col("chance") == 1).select("row")
        units_df = updated_df.filter(
            (col("chance") > 0) & (col("chance") < 1)
        ).withColumn("blocks", ceil(col("blocks") * cube.CONSTRAINTS / block_documents))
        if units_df.isEmpty():
            return


def _run_block_flight_phase(level: int, block: pa.Table) -> pa.Table:
    block = block.drop_columns("block").sort_by("lot")
    sizes = block["size"].to_numpy()
    rng = np.random.default_rng([level, block["lot"][0].as_py() % 2**64])
    if block["blocks"][0].as_py() == 1:
        word_tolerance = TOLERANCE * block["target"][0].as_py()
        probabilities = cube.draw(
            block["chance"].to_numpy(), sizes, rng, word_tolerance
        )
    else:
        probabilities = cube.run_flight_phase(block["chance"].to_numpy(), sizes, rng)
    return block.set_column(
        block.column_names.index("chance"), "chance", pa.array(probabilities)
    )
