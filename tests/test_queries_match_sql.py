"""Tests that every query expressible in SQL matches its reference SQL and has a scalable plan."""

import re

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from formcast.history import queries as history
from formcast.history import sql as history_sql
from formcast.learning import queries as learning
from formcast.learning import sql as learning_sql
from formcast.plans import queries as plans
from formcast.plans import sql as plans_sql
from formcast.season import queries as season
from formcast.season import sql as season_sql
from tests.support import (
    assert_matches_sql,
    column,
    data_dir,
    get_executed_plan,
    settings,
)

QUERY_SQL_PAIRS = {
    name.lower(): (getattr(queries, name.lower()), statement)
    for queries, sql in [
        (history, history_sql),
        (learning, learning_sql),
        (season, season_sql),
        (plans, plans_sql),
    ]
    for name, statement in vars(sql).items()
    if name.isupper() and hasattr(queries, name.lower())
}


@pytest.mark.parametrize("name", QUERY_SQL_PAIRS)
def test_query_matches_sql_on_sample_data(spark, name):
    query, statement = QUERY_SQL_PAIRS[name]
    folder = data_dir("sf0.001")
    result_df = query(spark, folder)
    assert_matches_sql(result_df, statement, folder)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_executed_plan(result_df)
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_executed_plan(learning.class_weights(spark, data_dir("sf0.001")))
    assert "struct<result_id:bigint,race_id:bigint,finish_position:string>" in plan
    assert "LessThanOrEqual(race_year,2019)" in plan


@pytest.mark.parametrize(
    "name", [name for name in QUERY_SQL_PAIRS if name != "attach_side_features"]
)
def test_query_matches_sql_on_edge_case_data(spark, odd_dir, name):
    query, statement = QUERY_SQL_PAIRS[name]
    assert_matches_sql(query(spark, odd_dir), statement, odd_dir)


def test_hot_key_join_keeps_all_matches_and_balances_partitions(spark, odd_dir):
    """Compare aggregates because the hot join key fans out to tens of millions of rows."""
    query, statement = QUERY_SQL_PAIRS["attach_side_features"]
    agg_exprs = [
        "count(*) AS matches",
        "sum(qualify_id * standing_id)::BIGINT AS pairs",
        "sum(qual_position_avg + points_championship * position_championship) AS features",
    ]
    joined_df = query(spark, odd_dir)
    assert_matches_sql(
        joined_df.groupBy("result_id").agg(*map(expr, agg_exprs)),
        f"SELECT result_id, {', '.join(agg_exprs)} FROM ({statement}) GROUP BY result_id",
        odd_dir,
    )
    partition_sizes = column(joined_df.groupBy(spark_partition_id()).count(), "count")
    assert max(partition_sizes) < sum(partition_sizes) / 4
