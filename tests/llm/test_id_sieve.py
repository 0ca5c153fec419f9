from collections import Counter

from pyspark.sql.functions import col, lit

from formcast.llm.id_sieve import split_by_bloom_filter
from tests.llm.corpora import documents, make_edge_case_documents, has_no_python_udfs
from tests.support import get_executed_plan, make_df


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    docs_df = spark.range(50_000).select(col("id").cast("int").alias("doc_id"))
    candidates_df, unmatched_df = split_by_bloom_filter(
        docs_df, spark.range(0, 50_000, 10).toDF("doc_id")
    )
    candidate_ids = {row.doc_id for row in candidates_df.collect()}
    assert candidate_ids >= set(range(0, 50_000, 10))
    assert len(candidate_ids) < 5000 + 0.04 * 45_000
    assert {row.doc_id for row in unmatched_df.collect()} == set(
        range(50_000)
    ) - candidate_ids
    assert "hashpartitioning" not in get_executed_plan(
        unmatched_df
    ) and has_no_python_udfs(unmatched_df)


def test_saturated_bloom_filter_has_no_false_negatives(spark):
    ids_df = spark.range(200_000).toDF("doc_id")
    assert split_by_bloom_filter(ids_df, ids_df, most_blocks=1)[1].isEmpty()


def test_split_preserves_edge_case_rows_and_columns(spark):
    conflicting_columns = dict.fromkeys(
        ["document", "hash", "block", "bit", "bits"], lit("mine")
    )
    docs_df = documents(
        spark, [*make_edge_case_documents(), (None, "no id")]
    ).withColumns(conflicting_columns)
    candidates_df, unmatched_df = split_by_bloom_filter(
        docs_df, make_df(spark, "doc_id long", [(None,)])
    )
    assert candidates_df.columns == unmatched_df.columns == docs_df.columns
    assert unmatched_df.filter(col("doc_id").isNull()).isEmpty()
    assert Counter(candidates_df.union(unmatched_df).collect()) == Counter(
        docs_df.collect()
    )


def test_empty_bloom_filter_matches_no_rows(spark):
    docs_df = spark.range(100).toDF("doc_id")
    assert [
        split_df.count()
        for split_df in split_by_bloom_filter(docs_df, docs_df.limit(0))
    ] == [0, 100]
