"""Tests for dataset splitting, preprocessing, profiling and oversampling."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from formcast.features import NUMERIC_FEATURES
from formcast.learning import imbalance, queries
from formcast.learning.imbalance import ClassSizes
from formcast.learning.preprocessing import GroupedPreprocessing, Preprocessing
from formcast.learning.splits import FIVE_YEAR_SPLITS, split_summary, temporal_split
from formcast.learning.training import train
from formcast.learning.training_sets import TrainingSets
from tests.support import column, make_df, collect_sorted_tuples

INPUT_SCHEMA = "n int, grid double, steady double, blank double, country string"
FEATURES = ["country", "grid", "steady", "blank"]
TRAIN_ROWS = [
    (1, 1.0, 0.1, None, "b"),
    (2, 3.0, 0.1, None, "a"),
    (3, None, 0.1, None, None),
]
HOLDOUT_ROWS = [(4, 2.0, 1.1, 5.0, "z")]
EXPECTED_FEATURES = [
    [-(1.5**0.5), 0, 0, 2],
    [1.5**0.5, 0, 0, 1],
    [0, 0, 0, 0],
    [0, 1, 5, -1],
]


def test_preprocessing_uses_training_statistics_only(spark):
    preprocessor = Preprocessing.fit(make_df(spark, INPUT_SCHEMA, TRAIN_ROWS), FEATURES)
    assert preprocessor.features == ["grid", "steady", "blank", "country"]
    vectors = column(
        preprocessor.with_vector(
            make_df(spark, INPUT_SCHEMA, TRAIN_ROWS + HOLDOUT_ROWS)
        ),
        "features",
        "n",
    )
    assert np.allclose(vectors, EXPECTED_FEATURES)
    assert vectors[2] == [0, 0, 0, 0]


@pytest.mark.parametrize("feature, expected", [("grid", 0), ("country", -1)])
def test_preprocessing_handles_all_numeric_or_all_categorical_features(
    spark, feature, expected
):
    preprocessor = Preprocessing.fit(
        make_df(spark, INPUT_SCHEMA, TRAIN_ROWS), [feature]
    )
    assert column(
        preprocessor.with_vector(make_df(spark, INPUT_SCHEMA, HOLDOUT_ROWS)), "features"
    ) == [[expected]]


def test_grouped_preprocessing_fits_each_group_independently(spark):
    def make_league(league_id, rows):
        return make_df(spark, INPUT_SCHEMA, rows).withColumn(
            "league_id", lit(league_id)
        )

    train_df = make_league(1, TRAIN_ROWS).union(make_league(2, HOLDOUT_ROWS))
    preprocessor = GroupedPreprocessing.fit(train_df, FEATURES, ["league_id"])
    df = (
        make_league(1, TRAIN_ROWS + HOLDOUT_ROWS)
        .union(make_league(2, HOLDOUT_ROWS))
        .union(make_league(3, HOLDOUT_ROWS))
    )
    vectors = column(preprocessor.with_vector(df), "features", "league_id", "n")
    assert np.allclose(vectors, [*EXPECTED_FEATURES, [0, 0, 0, 0]])


def test_temporal_split_allows_overlap_and_requires_race_year(spark):
    years_df = make_df(spark, "race_year int", [(1949,), (2019,), (2020,), (None,)])
    split_rows = collect_sorted_tuples(temporal_split(years_df, FIVE_YEAR_SPLITS))
    assert split_rows == [(2019, "train"), (2020, "test"), (2020, "val")]
    with pytest.raises(ValueError, match="race_year"):
        temporal_split(spark.range(1), FIVE_YEAR_SPLITS)


def test_empty_splits_are_logged_and_fail_training(spark, caplog):
    schema = "result_id int, race_id int, driver_id int, race_year int, winner int, grid double"
    df = make_df(spark, schema, [(1, 1, 1, 2024, 1, 1.0)])
    summary_df = split_summary(df.drop("race_year"), df, {"only": FIVE_YEAR_SPLITS})
    assert column(summary_df, "row_count", "split_name") == [1, 0, 0]
    assert "val split is empty" in caplog.text
    caplog.clear()
    sets = TrainingSets(df, FIVE_YEAR_SPLITS, ["grid"])
    assert "train split is empty" in caplog.text
    with pytest.raises(ValueError, match="no results"):
        train(sets)


def test_approximate_quantiles_are_within_error_bound(spark, odd_dir, sets):
    train_pdf = sets.split("train").toPandas()
    quantiles = queries.feature_quantiles_approx(spark, odd_dir).collect()
    assert len(quantiles) == 31 * len(NUMERIC_FEATURES)
    for feature, index, count, quantile in quantiles:
        values = train_pdf[feature].dropna()
        assert count == len(values) and (values == quantile).any()
        assert (
            (values < quantile).mean() - 0.005
            <= index / 32
            <= (values <= quantile).mean() + 0.005
        )


def test_synthetic_winners_interpolate_between_nearest_neighbours(sets):
    pdf = sets.oversampled().toArrow().to_pandas()
    real_pdf = pdf[~pdf.is_synthetic]
    synthetic_pdf = pdf[pdf.is_synthetic]
    assert dict(zip(real_pdf.row_id, real_pdf.features.map(list))) == dict(
        collect_sorted_tuples(sets.vectors("train"), "result_id", "features")
    )
    assert pdf.winner.mean() == 0.5
    assert sorted(synthetic_pdf.row_id) == list(range(1, len(synthetic_pdf) + 1))
    assert 0.45 < synthetic_pdf.blend.mean() < 0.55

    winners_by_id = dict(
        zip(
            real_pdf.row_id[real_pdf.winner == 1],
            real_pdf.features[real_pdf.winner == 1],
        )
    )
    winner_vectors = np.array(list(winners_by_id.values()))
    assert synthetic_pdf.base_id.nunique() >= 0.95 * len(winners_by_id)
    for row in synthetic_pdf.itertuples():
        base = winners_by_id[row.base_id]
        neighbour = winners_by_id[row.neighbour_id]
        kth_distance = np.sort(np.linalg.norm(winner_vectors - base, axis=1))[5]
        assert (
            row.base_id != row.neighbour_id
            and np.linalg.norm(neighbour - base) <= kth_distance + 1e-9
        )
        assert np.allclose(row.features, base + row.blend * (neighbour - base))


def make_labelled_points(spark, num_winners, num_losers):
    rows = [
        (n, int(n < num_winners), [float(n * n)])
        for n in range(num_winners + num_losers)
    ]
    return make_df(spark, "result_id bigint, winner int, features array<double>", rows)


def test_oversampling_is_independent_of_partitioning(spark):
    df = make_labelled_points(spark, 6, 20)
    single_partition_df, multi_partition_df = (
        imbalance.oversample(df.repartition(n), ClassSizes(6, 20), 1) for n in (1, 7)
    )
    assert collect_sorted_tuples(single_partition_df) == collect_sorted_tuples(
        multi_partition_df
    )


@pytest.mark.parametrize(
    "winners, losers, warns", [(5, 20, True), (9, 9, False), (9, 2, False)]
)
def test_oversampling_is_skipped_when_winners_are_too_few_or_not_minority(
    spark, caplog, winners, losers, warns
):
    df = make_labelled_points(spark, winners, losers)
    assert imbalance.oversample(df, ClassSizes.of(df), 1).count() == winners + losers
    assert ("too few" in caplog.text) == warns
