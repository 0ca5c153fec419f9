"""Tests for sliced windows and rankings against plain Python, and for skew handling in plans."""

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, collect_list, count, when

from formcast.operators.joins import lookup_join
from formcast.operators.ordered import SLICE_COLUMN, OrderedGroups
from formcast.operators.ranking import (
    with_competition_rank,
    leaderboard,
    with_row_number,
    pivot_top_n,
    with_group_aggregates,
)
from tests.support import (
    column,
    get_executed_plan,
    make_df,
    settings,
    override_slice_size,
    collect_sorted_tuples,
)

INPUT_SCHEMA = "id bigint, key string, value int"
ROWS_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "cold", None]),
        st.none() | st.integers(0, 4),
    ),
    min_size=10,
    max_size=60,
).map(lambda pairs: [(n, *pair) for n, pair in enumerate(pairs)])
PROPERTY_TEST_SETTINGS = hypothesis_settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


@PROPERTY_TEST_SETTINGS
@given(rows=ROWS_STRATEGY, slice_length=st.sampled_from([1, 6, 9]))
def test_window_frames_span_slice_boundaries(spark, rows, slice_length):
    with override_slice_size(spark, slice_length):
        groups = OrderedGroups.of(make_df(spark, INPUT_SCHEMA, rows), ["key"], ["id"])
    trailing_df = groups.trailing({"recent": (collect_list("value"), 5)})
    result_df = groups.sum_before("total", col("value"), onto=trailing_df)

    def compute_expected(row_id, key):
        preceding = [value for _, other_key, value in rows[:row_id] if other_key == key]
        return (
            row_id,
            [v for v in preceding[-5:] if v is not None],
            sum(filter(None, preceding)),
        )

    assert collect_sorted_tuples(result_df, "id", "recent", "total") == [
        compute_expected(n, key) for n, key, _ in rows
    ]


@PROPERTY_TEST_SETTINGS
@given(rows=ROWS_STRATEGY, slice_length=st.sampled_from([2, 5, 1000]))
def test_rankings_match_python_reference(spark, rows, slice_length):
    with override_slice_size(spark, slice_length):
        df = make_df(spark, INPUT_SCHEMA, rows)
        df = with_row_number(df, ["key"], [-col("value"), "id"], "number", len(rows))
        df = with_competition_rank(df, ["key"], "value", "rank", len(rows))
        df = with_group_aggregates(df, ["key"], {"size": count("*")}, len(rows))

    def compute_expected(row):
        group = [other for other in rows if other[1] == row[1]]
        group.sort(key=lambda other: (other[2] is not None, -(other[2] or 0), other[0]))
        rank = (
            None
            if row[2] is None
            else 1 + sum((value or 0) > row[2] for *_, value in group)
        )
        return row[0], group.index(row) + 1, rank, len(group)

    assert collect_sorted_tuples(df, "id", "number", "rank", "size") == list(
        map(compute_expected, rows)
    )


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 5000)
    return spark.range(90_000, numPartitions=8).withColumn("key", key)


def test_only_hot_key_is_split_into_balanced_slices(spark, skewed):
    with override_slice_size(spark, 1000):
        groups = OrderedGroups.of(skewed, ["key"], ["id"])
    slice_sizes = Counter(collect_sorted_tuples(groups.cut_rows(), "key", SLICE_COLUMN))
    assert {key for key, _ in slice_sizes} == {-1}
    assert sum(slice_sizes.values()) == 30_000
    assert max(slice_sizes.values()) < 1000
    assert "from_json" not in get_executed_plan(groups.cut_rows())


def test_tables_without_hot_keys_are_not_sliced(spark, skewed):
    with override_slice_size(spark, 1000):
        assert OrderedGroups.of(skewed.filter("key >= 0"), ["key"], ["id"]).cuts is None


def test_top_n_limit_is_applied_before_shuffle(skewed):
    plan = get_executed_plan(leaderboard(skewed, ["key"], ["id"], 3, "place"))
    assert "row_number(), 3, Partial" in plan


def test_lookup_join_supports_aqe_skew_handling(spark, skewed):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_executed_plan(
            lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
        )


def test_null_safe_lookup_join_is_opt_in(spark):
    df = make_df(spark, "key int", [(1,), (None,)])
    labels_df = make_df(spark, "key int, label string", [(1, "one"), (None, "none")])
    assert column(lookup_join(df, labels_df, ["key"]), "label", "key") == [None, "one"]
    assert column(lookup_join(df, labels_df, ["key"], nulls_match=True), "label") == [
        "none",
        "one",
    ]


def test_pivot_top_n_keeps_null_values_and_drops_small_groups(spark):
    entries = [(1, 2, None), (1, 1, "a"), (1, 3, "c"), (2, 1, "alone")]
    df = make_df(spark, "race int, place int, name string", entries)
    assert collect_sorted_tuples(
        pivot_top_n(df, ["race"], ["place"], "name", ["won", "second"])
    ) == [(1, "a", None)]
