"""Corpus preprocessing pipeline: language filtering, deduplication, source mixing and BPE.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All stages except the last return rows of their input and preserve its columns, regardless of
column names. Null ids, languages and sources are allowed, and empty input gives empty output.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from formcast.llm import bpe
from formcast.llm.exact_dedup import drop_exact_duplicates
from formcast.llm.language_id import filter_known_languages, train_language_model
from formcast.llm.mixing import apply_mix
from formcast.llm.queries import (
    build_cyclic_mix_plan,
    load_multilingual_vocabulary,
    read_documents,
)
from formcast.llm.simhash import drop_near_duplicates
from formcast.session import build_session
from formcast.sources.scratch import materialize_with_cleanup, release


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no labelled language.

    If no document has a ``lang`` label, there is nothing to train on and all rows are kept.
    """
    model = train_language_model(docs)
    return filter_known_languages(docs, model) if model.languages else docs


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts and rows, keeping the largest id. Null text counts as empty."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, clustered by SimHash of three-word shingles (Hamming distance <= 2).

    Keeps the smallest id in each cluster. Null and empty texts have fingerprint 0.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to three times) to source weights of 1, 2, 3, ...

    Null text counts as zero words. Documents are never truncated, so a very long one is either
    included in full or dropped.
    """
    return apply_mix(docs, build_cyclic_mix_plan(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids and a SHA-256 of the decoded text for each row, including duplicates.

    Null text produces no tokens.
    """
    return bpe.encode(docs, load_multilingual_vocabulary(), with_decoded=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", drop_copies),
    ("simhash_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each as Parquet and releasing it once consumed."""
    docs = read_documents(spark, sf_dir)
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
        if stage_index:
            release(previous_docs)
    return docs


def main() -> None:
    """Run the pipeline from the command line or ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the token ids, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
