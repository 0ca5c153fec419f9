"""Tests for feature table reuse when backtesting past seasons."""

from functools import partial

from formcast.history import feature_table
from formcast.plans import queries
from tests.support import assert_same_rows


def test_training_and_backtest_share_one_feature_table(
    spark, odd_dir, tmp_path, monkeypatch
):
    build_calls = []
    original_build = feature_table.with_all_features

    def spy_build(*args):
        build_calls.append(args)
        return original_build(*args)

    monkeypatch.setattr(feature_table, "with_all_features", spy_build)
    monkeypatch.setattr(queries, "train", partial(queries.train, numTrees=3))
    new_model_result = queries.backtest_championship(
        spark, odd_dir, str(tmp_path)
    ).toArrow()
    assert len(build_calls) == 1 and len(new_model_result)
    saved_model_result = queries.backtest_championship(
        spark, odd_dir, str(tmp_path)
    ).toArrow()
    assert_same_rows(new_model_result, saved_model_result)
