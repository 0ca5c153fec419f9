"""Tests for saved model reuse, run logging and hyperparameter search."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, when

from formcast.features import PRE_RACE_FEATURES
from formcast.learning import training_sets
from formcast.learning.bundle import load_bundle, save_bundle
from formcast.learning.fingerprints import fingerprints
from formcast.learning.search import build_param_grid, search_hyperparameters
from formcast.learning.splits import BENCHMARK_SPLITS
from formcast.learning.training_sets import TrainingSets, materialize_features
from formcast.session import map_concurrently
from tests.support import (
    column,
    make_df,
    pairwise_auc,
    override_slice_size,
    collect_sorted_tuples,
)


def with_modified_value(sets, split, col_name, transform):
    """Return a copy of the training sets with one value changed in one row of the given split."""
    target_id = min(column(sets.split(split).dropna(subset=col_name), "result_id"))
    value = when(col("result_id") == target_id, transform(col(col_name))).otherwise(
        col(col_name)
    )
    return TrainingSets(
        sets.table.withColumn(col_name, value), BENCHMARK_SPLITS, PRE_RACE_FEATURES
    )


def test_fingerprints_ignore_row_order_and_rounding_but_detect_data_changes(spark):
    first = (1, 1, 2.0, None, 0.3)
    second = (2, 0, 5.0, 1.0, 4.0)
    versions = {
        "given": [first, second],
        "same": [second, (*first[:-1], 0.1 + 0.2)],
        "labels swapped": [(1, 0, *first[2:]), (2, 1, *second[2:])],
        "null moved": [(1, 1, None, 2.0, 0.3), second],
        "sums swapped": [(*first[:-1], 4.0), (*second[:-1], 0.3)],
        "sum nudged": [(*first[:-1], 0.300001), second],
        "row doubled": [first, second, second],
    }
    features = ["grid", "circuit_wins", "constructor_points_std"]
    schema = f"version string, result_id long, winner int, {' double, '.join(features)} double"
    df = make_df(
        spark, schema, [(name, *row) for name in versions for row in versions[name]]
    )
    by_version = fingerprints(df, features, "version")
    assert [
        name for name in versions if by_version[name].matches(by_version["given"])
    ] == ["given", "same"]


def test_fingerprints_are_independent_of_slicing_and_partitioning(
    spark, odd_tables, sets
):
    repartitioned_tables = {
        **odd_tables,
        "race_results": odd_tables["race_results"].repartition(5),
    }
    with override_slice_size(spark, 60):
        rebuilt_sets = TrainingSets(
            materialize_features(repartitioned_tables),
            BENCHMARK_SPLITS,
            PRE_RACE_FEATURES,
        )
    assert all(
        rebuilt_sets.fingerprints[split].matches(expected)
        for split, expected in sets.fingerprints.items()
    )


def test_search_selects_best_validation_auc_and_ignores_test_labels(
    spark, sets, tmp_path
):
    param_grid = build_param_grid(maxDepth=[1, 3], numTrees=[1, 8])
    search = search_hyperparameters(sets, param_grid)
    report_pdf = search.report().toPandas()
    by_candidate = report_pdf.query("split_name == 'val'").groupby(
        ["maxDepth", "numTrees"]
    )
    aucs = [
        pairwise_auc(val_pdf.winner, val_pdf.probability) for _, val_pdf in by_candidate
    ]
    assert by_candidate.val_auc.max().tolist() == pytest.approx(aucs)
    assert set(report_pdf.candidate[report_pdf.is_best]) == {aucs.index(max(aucs))}
    assert len(report_pdf) == 4 * (sets.sizes["val"].rows + sets.sizes["test"].rows)

    flipped_label = when(BENCHMARK_SPLITS.holds("test"), 1 - col("winner")).otherwise(
        col("winner")
    )
    flipped_sets = TrainingSets(
        sets.table.withColumn("winner", flipped_label),
        BENCHMARK_SPLITS,
        PRE_RACE_FEATURES,
    )
    flipped_search = search_hyperparameters(flipped_sets, param_grid)
    assert (flipped_search.val_aucs, flipped_search.bundle.threshold) == (
        search.val_aucs,
        search.bundle.threshold,
    )

    save_bundle(search.bundle, str(tmp_path))
    saved_params = load_bundle(spark, str(tmp_path)).recipe["hyperparameters"]
    assert param_grid[search.best].items() <= saved_params.items()


def test_search_falls_back_to_first_candidate_without_validation_winners(sets):
    features_df = sets.table.filter(
        ~BENCHMARK_SPLITS.holds("val") | (col("winner") == 0)
    )
    param_grid = build_param_grid(maxDepth=[1, 2], maxIter=[1])
    no_val_winner_sets = TrainingSets(features_df, BENCHMARK_SPLITS, ["grid"])
    search = search_hyperparameters(no_val_winner_sets, param_grid, "gradient_boosting")
    results = set(
        collect_sorted_tuples(search.report(), "maxDepth", "val_auc", "is_best")
    )
    assert results == {(1, None, True), (2, None, False)}


def test_fingerprints_are_computed_once_under_concurrent_access(
    spark, feature_table, monkeypatch
):
    sets = TrainingSets(feature_table, BENCHMARK_SPLITS, ["grid"])
    scanned_row_counts = []

    def spy_fingerprints(df, *args):
        scanned_row_counts.append(df.count())
        return fingerprints(df, *args)

    monkeypatch.setattr(training_sets, "fingerprints", spy_fingerprints)
    first, *others = map_concurrently(spark, lambda _: sets.fingerprints, range(3))
    assert others == [first, first]
    assert scanned_row_counts == [sets.sizes["train"].rows + sets.sizes["val"].rows]
