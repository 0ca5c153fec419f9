"""The corpus operators as ready-made reports over a folder with ``documents.parquet``.

Each runs one operator over all documents. Large outputs, such as texts and token ids, are
reported as counts and digests. Vocabularies come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    to_json,
    when,
)

from formcast.llm import bpe, mixing
from formcast.llm.alignment import (
    TokenizerPair,
    align_tokens,
    count_pairs,
    with_support,
)
from formcast.llm.corpus import DOCUMENT_KEY_COLUMN, text_or_empty, words
from formcast.llm.divergence import SourceProfiles
from formcast.llm.exact_dedup import find_exact_duplicates
from formcast.llm.json_tokenizer import JsonTokenizer
from formcast.llm.language_id import identify_languages, train_language_model
from formcast.llm.ngram_scoring import train_and_score
from formcast.llm.piece_tokenizer import SentencePieceTokenizer
from formcast.llm.search import build_index, search
from formcast.llm.sharding import shuffle_into_shards
from formcast.llm.simhash import find_near_duplicates
from formcast.llm.substring_dedup import remove_repeated_passages
from formcast.llm.token_store import read_token_store, write_token_store
from formcast.operators.ranking import with_row_number
from formcast.sources.scratch import materialize, materialize_large_rows, scratch_path

SHARDS = 24
END_OF_DOCUMENT = 0
WEIGHT_CYCLE = 3
FOLDS = 5
SCORING_FOLDS, UNLEARNED_FOLD = 7, 2
QUERY_EVERY = 100
HITS = 10


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``documents.parquet`` from ``folder``."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def get_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {filename}.")
    return os.path.join(folder, filename)


def load_multilingual_vocabulary(folder: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual byte-level BPE vocabulary."""
    return bpe.Vocabulary.from_file(
        get_tokenizer_path("byte_bpe_multi_50k.tiktoken", folder)
    )


def load_tokenizer_pair(folder: str | None = None) -> TokenizerPair:
    """Load a byte-level BPE tokenizer and a SentencePiece model with byte fallback."""
    return TokenizerPair(
        JsonTokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json", folder)),
        SentencePieceTokenizer.from_file(
            get_tokenizer_path("piece_bpe_32k.model", folder)
        ),
    )


def build_cyclic_mix_plan(docs: DataFrame) -> DataFrame:
    """Plan a corpus-sized data mix, weighting the sorted sources 1, 2, 3, 1, 2, ..."""
    doc_sizes = mixing.measure_document_sizes(docs)
    order_by = [col("source").isNull(), "source"]
    sources = with_row_number(
        doc_sizes.select("source").distinct(), [], order_by, "place", kind="long"
    )
    weights = sources.withColumn("weight", (col("place") - 1) % WEIGHT_CYCLE + 1)
    return mixing.plan_mix(doc_sizes, mixing.compute_source_targets(doc_sizes, weights))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the word count a weighted mix samples from each document, with its source's target."""
    sampled_words = (col("copies") * col("size")).alias("taken")
    return build_cyclic_mix_plan(read_documents(spark, folder)).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's shard and slot after a uniform shuffle into equal-row-count shards.

    ``size`` is the byte size of the text and id. No shard is added later, so ``grown_shard`` is
    always null.
    """
    docs = read_documents(spark, folder).select("doc_id", "text")
    return shuffle_into_shards(docs, SHARDS).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 8).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded text."""
    docs = read_documents(spark, folder)
    return bpe.encode(docs, load_multilingual_vocabulary(), with_decoded=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_store_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store, then read them back and summarize each one."""
    store_path = scratch_path(spark, "tokens")
    tokenizer = JsonTokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    write_token_store(
        read_documents(spark, folder), store_path, tokenizer, END_OF_DOCUMENT
    )
    return read_token_store(spark, store_path, packed=True).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's exact-duplicate group size and the document retained from it."""
    digest = lower(F.hex(col(DOCUMENT_KEY_COLUMN)["sha256"]))
    duplicates = find_exact_duplicates(read_documents(spark, folder))
    return duplicates.withColumn("text_sha256", digest).drop(DOCUMENT_KEY_COLUMN)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` fifth from training."""
    fold = _assign_fold(FOLDS)
    docs = read_documents(spark, folder).select(
        "doc_id", "text", "lang", coalesce(fold == 0, lit(True)).alias("held_out")
    )
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 BM25 hits in the corpus, querying with the full text of every 100th id."""
    docs = read_documents(spark, folder)
    query_docs = docs.filter(col("doc_id") % QUERY_EVERY == 0)
    queries = query_docs.select(col("doc_id").alias("query_id"), "text")
    return search(build_index(docs), queries, HITS).select(
        "query_id", "rank", "doc_id", "score"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words substring deduplication removes per document, and hash the rest."""
    retained_digest = sha2(concat_ws(" ", words(col("text"))), 256).alias("kept_sha256")
    deduplicated = remove_repeated_passages(read_documents(spark, folder))
    return deduplicated.select("doc_id", "n_words", "n_removed", retained_digest)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's hex SimHash and the smallest id in its near-duplicate group."""
    hex_fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    groups = find_near_duplicates(read_documents(spark, folder))
    return groups.select("doc_id", hex_fingerprint, "component_id", "component_size")


def trigram_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each text's log10 probability under a trigram model not trained on ``held_out``."""
    held_out = coalesce(_assign_fold(SCORING_FOLDS) == UNLEARNED_FOLD, lit(True))
    docs = read_documents(spark, folder)
    model, scores = train_and_score(docs, ~held_out, scratch_path(spark, "trigrams"))
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Per language and source, rank the other sources by distance and list its typical terms."""
    profiles = SourceProfiles.of(read_documents(spark, folder))

    def label_part(name: str, report: DataFrame) -> DataFrame:
        renamed = report.toDF("lang", "source", "item", "value", "rank")
        return renamed.select(
            "lang", "source", lit(name).alias("part"), "item", "value", "rank"
        )

    return label_part("pair", profiles.distances()).union(
        label_part("term", profiles.typical_terms())
    )


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Report each text's token alignment between two tokenizers and how frequent its links are."""
    aligned = align_tokens(read_documents(spark, folder), load_tokenizer_pair())
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    materialized = materialize_large_rows(
        aligned.withColumn("groups_sha256", digest).drop("groups")
    )
    return with_support(materialized, materialize(count_pairs(materialized))).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def _assign_fold(num_folds: int) -> Column:
    """Hash ``doc_id`` to a fold in ``[0, num_folds)``. A null id gives a null fold."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
