"""On-disk storage for token ids, compressed per document with a shared zstandard dictionary.

Short documents compress poorly on their own, and a single compressed stream prevents random
access. A dictionary trained on serialized id arrays solves both problems. A store is a directory
of numbered versions, each published only once it is complete, with three tables:

``dictionary``
    One row: the dictionary, its SHA-256, and the dtype of the little-endian ids.
``blocks``
    The documents in ascending ``doc_id`` order. Each row holds roughly a megabyte of ``frames``,
    one per document, along with their index (``doc_ids``, ``frame_offsets``, ``token_offsets``)
    and the hash of the dictionary needed to decompress them.
``parts``
    For each block file, the total number of tokens in all preceding files.

Parquet is only the container format. It lets executors write to any file system Spark supports,
makes task retries safe, and lets lookups skip files by id range.

Null text is treated as empty and stores only the end id. Duplicate rows are all stored. Rows with
the same id are ordered by text hash, and null ids sort last. Empty input produces an empty store.
Even a very long text is encoded in one call and stored as a single frame.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    element_at,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    spark_partition_id,
    substring,
    xxhash64,
)

from formcast.llm.batches import (
    Batches,
    as_binary,
    as_lists,
    split_batches,
    get_bytes_and_offsets,
    map_batches,
    sizes_to_offsets,
    get_offsets,
)
from formcast.llm.corpus import select_id_and_text
from formcast.llm.json_tokenizer import JsonTokenizer
from formcast.llm.word_cache import TEXT_BYTES_PER_BATCH
from formcast.operators.ordered import preceding_rows_frame
from formcast.sources.folders import latest_version, new_version
from formcast.sources.tables import create_local_table

log = logging.getLogger(__name__)

# Limits on the dictionary training sample: number of documents and characters per document.
SAMPLE_DOCUMENTS = 2000
SAMPLE_CHARACTERS = 4096
DICTIONARY_BYTES = 64 << 10
BLOCK_TOKENS = 1 << 19

_COMPRESSION_LEVEL = 3
_DICTIONARY_SCHEMA = "content binary, sha256 string, id_type string"
_BLOCK_SCHEMA = (
    "part int, first_id long, last_id long, dictionary_sha256 string, doc_ids array<long>, "
    "token_offsets array<long>, frame_offsets array<long>, frames binary"
)


@dataclass(frozen=True)
class SharedDictionary:
    """A store's zstandard dictionary and the NumPy dtype used to serialize its token ids."""

    content: bytes
    id_type: str

    @classmethod
    def train(cls, samples: list[bytes], id_type: str) -> SharedDictionary:
        """Train on serialized documents, falling back to the raw samples if there are too few."""
        try:
            trained = zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=6)
        except zstandard.ZstdError as error:
            log.warning(
                "Using %d documents as an untrained dictionary: %s", len(samples), error
            )
            return cls(b"".join(samples)[-DICTIONARY_BYTES:], id_type)
        return cls(trained.as_bytes(), id_type)

    @property
    def sha256(self) -> str:
        """The content hash that blocks use to reference this dictionary."""
        return hashlib.sha256(self.content).hexdigest()

    def compressor(self) -> zstandard.ZstdCompressor:
        """Return a compressor that writes one checksummed frame per call."""
        zstd_dict = zstandard.ZstdCompressionDict(self.content)
        return zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, zstd_dict, write_checksum=True, write_dict_id=False
        )

    def decompressor(self) -> zstandard.ZstdDecompressor:
        """Return a decompressor for the frames written by ``compressor``."""
        return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(self.content))


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer: JsonTokenizer,
    end_id: int,
    sample_size: int = SAMPLE_DOCUMENTS,
) -> None:
    """Tokenize each text, append ``end_id``, and publish the ids as a new version in ``folder``."""
    spark = docs.sparkSession
    texts = select_id_and_text(docs).withColumn("text", make_valid_utf8("text"))
    id_type = "<u2" if max(tokenizer.largest_id, end_id) < 2**16 else "<u4"
    sample_ids = tokenizer.encode(_sample_passages(texts, sample_size))
    dictionary = SharedDictionary.train(
        _serialize(sample_ids, end_id, id_type).to_pylist(), id_type
    )
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)

    def encode_partition(batches: Batches) -> Batches:
        encoded = (
            pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": tokenizer_bc.value.encode(batch["text"]),
                }
            )
            for batch in split_batches(batches, "text", TEXT_BYTES_PER_BATCH)
        )
        return _blocks(split_batches(encoded, "ids", BLOCK_TOKENS), end_id, dictionary)

    # The input partition id salts heavily duplicated rows so that range partitioning can split
    # them. Unlike a row number, it is stable across task retries.
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text"), "reader"]
    salted = texts.withColumn("reader", spark_partition_id())
    sorted_texts = (
        salted.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("reader")
    )
    with new_version(spark, folder, "tokens") as path:
        blocks = map_batches(sorted_texts, encode_partition, _BLOCK_SCHEMA)
        # Rows are large, so row groups must be flushed after only a few rows.
        write_options = {
            "parquet.block.size": 8 << 20,
            "parquet.page.size.row.check.min": 1,
        }
        blocks.write.options(**write_options).parquet(
            f"{path}/blocks", compression="none"
        )
        _compute_part_offsets(_read_blocks(spark, path)).write.parquet(f"{path}/parts")
        dictionary_rows = [(dictionary.content, dictionary.sha256, id_type)]
        create_local_table(spark, _DICTIONARY_SCHEMA, dictionary_rows).write.parquet(
            f"{path}/dictionary"
        )


def read_token_store(
    spark: SparkSession,
    folder: str,
    doc_ids: Sequence[int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` per document.

    Pass a short list of ``doc_ids`` to read only their blocks and decompress only their frames.
    With ``packed``, ids are returned as little-endian uint32 bytes instead of an array.
    """
    version = latest_version(spark, folder)
    if version is None:
        raise FileNotFoundError(f"There is no finished token store in {folder}.")
    dictionary_row = spark.read.parquet(f"{version.path}/dictionary").first()
    dictionary = SharedDictionary(bytes(dictionary_row.content), dictionary_row.id_type)
    blocks = _read_blocks(spark, version.path)
    if doc_ids is not None:
        predicates = (
            lit(doc_id).between(col("first_id"), col("last_id")) for doc_id in doc_ids
        )
        blocks = blocks.filter(reduce(or_, predicates, lit(False)))

    def decode_partition(batches: Batches) -> Batches:
        for batch in batches:
            for block in batch.to_struct_array():
                yield _decode_block(block, dictionary, doc_ids, packed)

    blocks_with_offsets = blocks.join(
        spark.read.parquet(f"{version.path}/parts"), "part"
    )
    ids_type = "binary" if packed else "array<int>"
    return map_batches(
        blocks_with_offsets,
        decode_partition,
        f"doc_id long, start long, n_tokens long, ids {ids_type}",
    )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks")


def _compute_part_offsets(blocks: DataFrame) -> DataFrame:
    """Return each part's token offset. The unpartitioned window has only one row per write task."""
    sizes = blocks.groupBy("part").agg(
        F.max(element_at("token_offsets", -1)).alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        preceding_rows_frame(Window.orderBy("part"))
    )
    return sizes.select("part", coalesce(preceding_tokens, lit(0)).alias("start"))


def _sample_passages(texts: DataFrame, size: int) -> pa.Array:
    """Hash-sample one passage each from up to ``size`` texts. Pre-filtering avoids a large top-k."""
    row_hash = xxhash64("doc_id", "text")
    num_starts = greatest(length("text") - SAMPLE_CHARACTERS + 1, lit(1))
    start = (pmod(xxhash64(row_hash), num_starts) + 1).cast("int")
    sampled_rows = (
        texts.filter(row_hash % max(1, texts.count() // (2 * size)) == 0)
        .select(
            row_hash.alias("lot"),
            substring("text", start, SAMPLE_CHARACTERS).alias("text"),
        )
        .orderBy("lot")
        .take(size)
    )
    return pa.array([row.text for row in sampled_rows], pa.string())


def _serialize(ids: pa.ListArray, end_id: int, id_type: str) -> pa.Array:
    offsets = get_offsets(ids)
    terminated_ids = np.insert(
        ids.flatten().to_numpy().astype(id_type), offsets[1:], end_id
    )
    return as_binary(
        terminated_ids, (offsets + np.arange(len(offsets))) * terminated_ids.itemsize
    )


def _blocks(
    encoded_batches: Batches, end_id: int, dictionary: SharedDictionary
) -> Batches:
    """Compress each batch of documents into one row of the ``blocks`` table."""
    compressor = dictionary.compressor()
    tokens_written = 0
    for batch in encoded_batches:
        documents = _serialize(batch["ids"], end_id, dictionary.id_type)
        frames = [
            compressor.compress(document) for document in documents.to_numpy(False)
        ]
        token_offsets = (
            tokens_written
            + get_offsets(documents) // np.dtype(dictionary.id_type).itemsize
        )
        tokens_written = token_offsets[-1]
        yield pa.record_batch(
            {
                "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "first_id": pa.repeat(pc.min(batch["doc_id"]), 1),
                "last_id": pa.repeat(pc.max(batch["doc_id"]), 1),
                "dictionary_sha256": [dictionary.sha256],
                "doc_ids": as_lists(batch["doc_id"], np.array([0, len(batch)])),
                "token_offsets": [token_offsets],
                "frame_offsets": [sizes_to_offsets(np.fromiter(map(len, frames), int))],
                "frames": [b"".join(frames)],
            }
        )


def _decode_block(
    block: pa.StructScalar,
    dictionary: SharedDictionary,
    requested_ids: Sequence[int] | None,
    packed: bool,
) -> pa.RecordBatch:
    if block["dictionary_sha256"].as_py() != dictionary.sha256:
        raise ValueError(
            "A block was written with another dictionary than the stored one."
        )
    doc_ids = block["doc_ids"].values
    indices = np.arange(len(doc_ids))
    if requested_ids is not None:
        indices = np.flatnonzero(pc.is_in(doc_ids, pa.array(requested_ids, pa.int64())))
    frames = memoryview(block["frames"].as_buffer())
    frame_offsets = block["frame_offsets"].values.to_numpy().tolist()
    decompress = dictionary.decompressor().decompress
    documents = [
        decompress(frames[frame_offsets[i] : frame_offsets[i + 1]])
        for i in indices.tolist()
    ]
    data, byte_offsets = get_bytes_and_offsets(pa.array(documents, pa.binary()))
    stored_ids = data.view(dictionary.id_type)
    ids = stored_ids.astype("<i4")
    offsets = byte_offsets // stored_ids.itemsize
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(indices),
            "start": block["start"].as_py()
            + block["token_offsets"].values.to_numpy()[indices],
            "n_tokens": np.diff(offsets),
            "ids": (
                as_binary(ids, offsets * ids.itemsize)
                if packed
                else as_lists(ids, offsets)
            ),
        }
    )
