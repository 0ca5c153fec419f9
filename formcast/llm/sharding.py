"""Uniformly shuffle rows into equal-sized shards using only Spark expressions.

In a uniformly random permutation, the row counts sent from each input partition to each shard
follow a multivariate hypergeometric distribution (Gustedt, "Efficient sampling of random
permutations", 2008). The job samples this *communication matrix* from the partition sizes alone,
permutes each partition, sends contiguous row ranges to the shards according to the matrix, and
permutes each shard. Rows cross the network once and routing ignores their content, so no text, id
or source can become a hot key.

The matrix size is capped so that it can always be broadcast. Excess input partitions are coalesced.
If there are still too many cells, each matrix column (a *receiver*) covers several shards and
distributes its permuted rows among them round-robin. The shuffle remains exactly uniform.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from formcast.functions.arrays import count_at_most
from formcast.operators.columns import constant_array
from formcast.operators.ordered import preceding_rows_frame
from formcast.sources.scratch import materialize

# Each receiver permutes its rows in hash buckets (lanes) of about this size, so that no single
# task has to process a whole shard.
LANE_ROWS = 256
MATRIX_CELLS = 2**20

_MAX_SENDERS = 2**15
# Beyond this limit, lanes grow in size rather than in number.
_MAX_LANES = 2**20
# monotonically_increasing_id() stores the row position in this many low bits, and the partition
# id in the bits above.
_POSITION_BITS = 33


def compute_shard_sizes(total_rows: int, num_shards: int) -> list[int]:
    """Return shard sizes that sum to ``total_rows`` and differ by at most one."""
    base_size, remainder = divmod(total_rows, num_shards)
    return [base_size + (shard < remainder) for shard in range(num_shards)]


def sample_communication_matrix(
    row_sums: Sequence[int], column_sums: Sequence[int], seed: int
) -> np.ndarray:
    """Sample a count matrix with the given marginals, as induced by a uniform permutation."""
    # Unlike NumPy's newer Generator, RandomState supports populations of over a billion.
    rng = np.random.RandomState(seed)
    matrix = np.zeros((len(row_sums), len(column_sums)), np.int64)
    capacities = list(column_sums)
    for sender, remaining in enumerate(row_sums):
        other_capacity = sum(capacities)
        for receiver, capacity in enumerate(capacities):
            other_capacity -= capacity
            count = (
                int(rng.hypergeometric(capacity, other_capacity, remaining))
                if remaining
                else 0
            )
            matrix[sender, receiver] = count
            capacities[receiver] -= count
            remaining -= count
    return matrix


def shuffle_into_shards(
    df: DataFrame, num_shards: int, seed: int = 42, matrix_cells: int = MATRIX_CELLS
) -> DataFrame:
    """Add a random ``shard`` and a ``slot`` (contiguous position in the shard), both zero-based.

    Shard sizes differ by at most one row. Every row appears once, including null, empty and
    duplicate rows. Existing ``shard`` and ``slot`` columns are replaced, and empty input gives
    empty output. The result is deterministic for a given seed, input and partitioning.
    """
    if min(num_shards, matrix_cells) < 1:
        raise ValueError("There must be at least one shard and one cell of the matrix.")
    # Materialize the permuted partitions so that a retried task sends the same rows.
    permuted = materialize(
        df.drop("shard", "slot")
        .coalesce(min(_MAX_SENDERS, matrix_cells))
        .select(struct("*").alias("row"), monotonically_increasing_id().alias("ticket"))
        .sortWithinPartitions(_seeded_hash(seed, "send"))
        .withColumn("ticket", monotonically_increasing_id())
    ).withColumn("sender", shiftright("ticket", _POSITION_BITS))
    sender_sizes = dict(sorted(permuted.groupBy("sender").count().collect()))
    total_rows = sum(sender_sizes.values())
    num_receivers = min(num_shards, matrix_cells // max(len(sender_sizes), 1))
    shard_sizes = compute_shard_sizes(total_rows, num_shards)
    receiver_sizes = [
        sum(shard_sizes[receiver::num_receivers]) for receiver in range(num_receivers)
    ]
    num_lanes = math.ceil(min(total_rows / LANE_ROWS, _MAX_LANES) / num_receivers) or 1

    range_ends = _compute_range_ends(
        df.sparkSession, sender_sizes, receiver_sizes, seed
    )
    routed = permuted.join(broadcast(range_ends), "sender").select(
        "row",
        "ticket",
        count_at_most(
            col("ticket") % 2**_POSITION_BITS, col("ends"), num_receivers
        ).alias("receiver"),
        pmod(_seeded_hash(seed, "lane"), lit(num_lanes)).alias("lane"),
    )
    shards_per_receiver = ceil((num_shards - col("receiver")) / num_receivers)
    shard = col("receiver") + col("place") % shards_per_receiver * num_receivers
    slot = floor(col("place") / shards_per_receiver)
    shuffled = _permute_received(routed, seed)
    return shuffled.select(
        "row.*", shard.cast("int").alias("shard"), slot.alias("slot")
    )


def _seeded_hash(seed: int, salt: str) -> Column:
    return xxhash64("ticket", lit(seed), lit(salt))


def _compute_range_ends(
    spark: SparkSession,
    sender_sizes: dict[int, int],
    receiver_sizes: Sequence[int],
    seed: int,
) -> DataFrame:
    """For each input partition, return the end offset of the row range sent to each receiver."""
    ends = sample_communication_matrix(
        list(sender_sizes.values()), receiver_sizes, seed
    ).cumsum(axis=1)
    records = [
        {"sender": sender, "ends": offsets}
        for sender, offsets in zip(sender_sizes, ends.tolist())
    ]
    schema = StructType.fromDDL("sender long, ends array<long>")
    inlined_records = inline(constant_array(json.dumps(records), schema))
    return spark.range(1, numPartitions=1).select(inlined_records)


def _permute_received(routed: DataFrame, seed: int) -> DataFrame:
    """Add ``place``, a random contiguous index over each receiver's rows, assigned lane by lane."""
    preceding_lanes = preceding_rows_frame(
        Window.partitionBy("receiver").orderBy("lane")
    )
    lane_offsets = (
        routed.groupBy("receiver", "lane")
        .count()
        .select("receiver", "lane", F.sum("count").over(preceding_lanes).alias("start"))
    )
    lane_window = Window.partitionBy("receiver", "lane").orderBy(
        _seeded_hash(seed, "receive"), "ticket"
    )
    return (
        routed.withColumn("number", row_number().over(lane_window))
        .join(lane_offsets, ["receiver", "lane"])
        .withColumn("place", coalesce("start", lit(0)) + col("number") - 1)
    )
