"""Tests for prefiltering rows with a bitmap of IDs before a join."""

from formcast.operators.joins import prefilter_by_bitmap
from tests.support import column, make_df


def test_prefilter_matches_either_key_with_no_duplicates_and_few_false_positives(spark):
    df = spark.range(10_000).selectExpr("id", "id div 2 AS driver", "id div 10 AS team")
    keys_df = make_df(spark, "driver int, team int", [(7, 500), (7, None), (None, 500)])
    candidate_ids = column(prefilter_by_bitmap(df, keys_df, ["driver", "team"]), "id")
    assert {14, 15, *range(5000, 5010)} <= set(candidate_ids)
    assert len(candidate_ids) == len(set(candidate_ids)) < 40
