"""A Bloom filter on document IDs that avoids shuffling documents a join would not match.

Deduplication affects few documents, but joining with its results would shuffle every text.
Instead, a bitmap of the relevant hashed IDs is broadcast. It has no false negatives but a few
false positives, so candidates must still go through the exact join. The bitmap size is capped:
adding IDs beyond its capacity only raises the false positive rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    getbit,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    struct,
    substring,
    xxhash64,
)

from formcast.sources.scratch import materialize, release

BITS_PER_ID = 32
# Each block is 4 KiB, which caps the broadcast at 32 MiB.
MAX_BLOCKS = 8192

_BLOCK_BITS = 32768


def split_by_bloom_filter(
    docs: DataFrame, ids: DataFrame, most_blocks: int = MAX_BLOCKS
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows whose ``doc_id`` may be in ``ids`` and rows where it is definitely not.

    Every row appears in exactly one output, with all its columns. Null is treated as a regular ID.
    """
    id_hash = xxhash64(col("doc_id").cast("long")).alias("hash")
    hashes_df = materialize(ids.select(id_hash).distinct())
    num_blocks = min(most_blocks, hashes_df.count() * BITS_PER_ID // _BLOCK_BITS + 1)
    position_cols = [
        (shiftrightunsigned("hash", 32) % num_blocks).alias("block"),
        pmod("hash", lit(_BLOCK_BITS)).cast("int").alias("bit"),
    ]
    by_block = hashes_df.select(*position_cols).repartition("block").groupBy("block")
    bitmap_df = materialize(by_block.agg(bitmap_construct_agg("bit").alias("bits")))
    release(hashes_df)

    byte = conv(F.hex(substring("bits", shiftright("bit", 3) + 1, 1)), 16, 10).cast(
        "int"
    )
    is_candidate = getbit(byte, col("bit") % 8).eqNullSafe(1)
    joined_df = (
        docs.select(struct("*").alias("document"), id_hash)
        .select("document", *position_cols)
        .join(broadcast(bitmap_df), "block", "left")
    )
    return joined_df.filter(is_candidate).select("document.*"), joined_df.filter(
        ~is_candidate
    ).select("document.*")
