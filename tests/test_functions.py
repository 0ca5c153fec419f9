from datetime import datetime

import numpy as np
from pyspark.sql.functions import col

from formcast.functions.numbers import to_number, uniform_draw
from formcast.functions.points import PointsScale, position_score
from formcast.functions.text import format_percent, normalize_key, title_key
from formcast.operators.columns import coerce_numeric, coerce_timestamp, resolve_columns
from tests.support import make_df, settings, collect_sorted_tuples


def evaluate_column_function(spark, function, data_type, cases):
    df = make_df(spark, f"value {data_type}", [(value,) for value in cases])
    return dict(df.select("value", function(col("value"))).collect())


def test_to_number_parses_only_finite_decimals(spark):
    invalid_values = [
        None,
        "",
        "\\N",
        "R",
        "NaN",
        "inf",
        "2d",
        "1f",
        "0x10",
        "1,5",
        "1e999",
        ".",
    ]
    invalid_values += ["\t3", "3\n"]
    cases = {
        "3": 3,
        " +3.0 ": 3,
        "03": 3,
        "-.5": -0.5,
        "2.5E1": 25,
        "9876543210": 9876543210,
    }
    cases |= dict.fromkeys(invalid_values)
    assert evaluate_column_function(spark, to_number, "string", cases) == cases


def test_coerce_numeric_skips_missing_columns_and_converts_nan_to_null(spark):
    df = make_df(spark, "a double, b int", [(float("nan"), 1), (2.0, None)])
    assert collect_sorted_tuples(coerce_numeric(df, ["a", "b", "absent"])) == [
        (None, 1.0),
        (2.0, None),
    ]


def test_coerce_timestamp_is_strict_unless_given_extra_formats(spark):
    df = make_df(
        spark, "n int, day string", enumerate(["2025-03-09", "2025-02-30", "9/3/2025"])
    )
    midnight = datetime(2025, 3, 9)
    with settings(spark, {"spark.sql.session.timeZone": "America/Sao_Paulo"}):
        assert collect_sorted_tuples(coerce_timestamp(df, "day")) == [
            (0, midnight),
            (1, None),
            (2, None),
        ]
        assert collect_sorted_tuples(coerce_timestamp(df, "day", ["d/M/yyyy"]))[2] == (
            2,
            midnight,
        )


def test_resolve_columns_uses_first_matching_alias(spark):
    df = make_df(spark, "a int, b int", []).toDF(" Driver ", "pilot ")
    resolved_df = resolve_columns(df, {"driver_name": ["driver", "Driver", "pilot"]})
    assert resolved_df.columns == ["driver_name", "pilot"]


def test_normalizes_name_and_title_keys(spark):
    name_cases = {"\u00a0Åland  Cup\t": "åland  cup", " ": "", None: None}
    title_cases = {"Up-Hill  Cup - Old-Town - East": "up hill cup", "- Cup -": "cup"}
    assert (
        evaluate_column_function(spark, normalize_key, "string", name_cases)
        == name_cases
    )
    assert (
        evaluate_column_function(spark, title_key, "string", title_cases) == title_cases
    )


def test_format_percent_rounds_to_one_decimal(spark):
    cases = {0.1234: "12.3%", 0.0: "0.0%", 1.0: "100.0%", 0.0625: "6.2%", None: None}
    assert evaluate_column_function(spark, format_percent, "double", cases) == cases


def test_points_and_scores_handle_edge_case_positions(spark):
    points = {1.0: 25, 2.9: 18, 10.5: 1, 11.0: 0, 0.9: 0, -1.0: 0, 1e300: 0, None: 0}
    scores = {1.0: 25, 2.9: 24, 26.0: 0, 1e300: 0, -0.9: 26, None: 0}
    assert (
        evaluate_column_function(spark, PointsScale().for_place, "double", points)
        == points
    )
    assert evaluate_column_function(spark, position_score, "double", scores) == scores


def test_draws_are_uniform_and_independent(spark):
    draws_df = spark.range(20_000).select(
        uniform_draw(1, "a", "id"), uniform_draw(1, "b", "id")
    )
    first, second = np.array(draws_df.collect()).T
    assert 0 <= first.min() and first.max() < 1
    assert np.abs(np.histogram(first, bins=10)[0] - 2000).max() < 200
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.03
