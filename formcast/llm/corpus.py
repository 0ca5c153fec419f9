"""Document columns, word tokenization and document keys shared by all corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    struct,
    to_json,
    unhex,
)

from formcast.llm.id_sieve import split_by_bloom_filter

# Words are delimited by ASCII whitespace: space, tab, LF, vertical tab, form feed and CR.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOCUMENT_KEY_COLUMN = "document_key"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to long and ``text`` with nulls replaced by empty strings."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def words(text: Column) -> Column:
    """Split a text into an array of words, preserving order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def document_key(*extra_columns: str) -> Column:
    """Build a composite key from the id and text digest, since ids may be null or duplicated.

    The key is a struct, so joins on it are null-safe. Keys sort by id, with nulls last.
    """
    return struct(
        col("doc_id").isNull().alias("unnumbered"),
        col("doc_id").cast("long").alias("doc_id"),
        unhex(sha2(text_or_empty(), 256)).alias("sha256"),
        *extra_columns,
    ).alias(DOCUMENT_KEY_COLUMN)


def replicate_documents(
    docs: DataFrame,
    copy_counts: DataFrame,
    extra_columns: Sequence[str] = (),
    num_tasks: int = 1,
) -> DataFrame:
    """Replicate each document as many times as ``copy_counts`` specifies, keeping all columns.

    ``copy_counts`` has one row per ``document_key(*extra_columns)`` with the number of ``copies``.
    Documents that share a key are first deduplicated to one row, chosen by content. Replication of
    each document is spread across ``num_tasks`` tasks; using more than one adds a shuffle.
    """
    # Match the join key's exact type so that the window and the join share one shuffle of the text.
    key = (
        document_key(*extra_columns)
        .cast(copy_counts.schema[DOCUMENT_KEY_COLUMN].dataType)
        .alias(DOCUMENT_KEY_COLUMN)
    )
    keyed = docs.select(key, struct("*").alias("document"))
    tiebreaker = to_json(col("document").dropFields("text"))
    row_number = F.row_number().over(
        Window.partitionBy(DOCUMENT_KEY_COLUMN).orderBy(tiebreaker)
    )
    selected = (
        keyed.withColumn("place", row_number)
        .filter(col("place") == 1)
        .join(
            copy_counts.filter(col("copies") > 0).select(DOCUMENT_KEY_COLUMN, "copies"),
            DOCUMENT_KEY_COLUMN,
        )
    )
    if num_tasks > 1:
        chunk_size = ceil(col("copies") / num_tasks)
        selected = (
            selected.withColumn(
                "lot", explode(sequence(lit(0), col("copies") - 1, chunk_size))
            )
            .withColumn("copies", least(chunk_size, col("copies") - col("lot")))
            .repartition(num_tasks, DOCUMENT_KEY_COLUMN, "lot")
        )
    return selected.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        "document.*"
    )


def filter_documents_by_key(
    docs: DataFrame, keys_to_keep: DataFrame, candidate_keys: DataFrame
) -> DataFrame:
    """Return one row for each ``document_key`` in ``keys_to_keep``, keeping all columns.

    ``candidate_keys`` must include the key of every row to drop, including duplicates. A Bloom
    filter lets almost all other documents bypass the shuffle.
    """
    candidates, unaffected = split_by_bloom_filter(
        docs, candidate_keys.select(col(DOCUMENT_KEY_COLUMN)["doc_id"].alias("doc_id"))
    )
    return unaffected.union(
        replicate_documents(candidates, keys_to_keep.withColumn("copies", lit(1)))
    )
