"""Tests that streaming jobs match their batch equivalents despite out-of-order input and crashes."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    stddev_samp,
    try_divide,
)

from formcast.evaluation.metrics import count_outcomes, with_metrics
from formcast.history.driver_form import (
    FORM_FEATURES,
    group_by_driver,
    with_rolling_form,
)
from formcast.history.results import clean_results, enrich_results, label_winner
from formcast.season.context import Season
from formcast.season.form import with_form
from formcast.season.standings import driver_standings
from formcast.sources.tables import read_stream
from formcast.streaming.archive import (
    DriverForm,
    EnrichedResults,
    TeamRecords,
    YearlyMetrics,
)
from formcast.streaming.season import RacePredictions, RecentForm, Standings
from tests.support import (
    assert_same_rows,
    column,
    list_scratch_tables,
    override_slice_size,
    table,
)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def replay(spark, odd_tables, tmp_path, folder):
    """Stream a table in two random splits, simulating a crash and job restart between them."""

    def run(table_name, job_factory, transform=lambda stream_df: stream_df):
        input_dir = str(tmp_path / "inbox")
        for split_index, split_df in enumerate(
            odd_tables[table_name].randomSplit([1.0, 1.0], seed=3)
        ):
            split_df.write.mode("append").parquet(input_dir)
            job_factory().start(
                transform(read_stream(spark, input_dir, table_name))
            ).awaitTermination()
            if split_index == 0:
                # Simulate a crash after the batch is written but before Spark commits it to the checkpoint.
                for commit_file in list(Path(folder, "progress", "commits").iterdir()):
                    commit_file.unlink()
        return job_factory().read()

    return run


def assert_stream_matches_batch(streamed_df, batch_df):
    common_columns = [name for name in streamed_df.columns if name in batch_df.columns]
    assert_same_rows(
        streamed_df.select(common_columns).toArrow(),
        batch_df.select(common_columns).toArrow(),
    )


def test_enriched_results_match_batch(spark, odd_tables, folder, replay):
    streamed_df = replay(
        "race_results", lambda: EnrichedResults(spark, folder, odd_tables)
    )
    assert_stream_matches_batch(streamed_df, label_winner(enrich_results(odd_tables)))


def test_driver_form_matches_batch_features_for_next_race(
    spark, odd_tables, folder, replay
):
    results_df = clean_results(odd_tables["race_results"])
    next_results_df = results_df.groupBy("driver_id").agg(
        count("*").alias("result_count"),
        F.max("race_id").alias("last_race_id"),
        (F.max("race_id") + 1).alias("race_id"),
    )
    form_df = with_rolling_form(
        group_by_driver(
            results_df.unionByName(next_results_df, allowMissingColumns=True)
        )
    )
    streamed_df = replay("race_results", lambda: DriverForm(spark, folder))
    assert streamed_df.columns[3:] == list(FORM_FEATURES)
    assert_stream_matches_batch(streamed_df, form_df.dropna(subset=["result_count"]))


def test_team_records_match_batch(spark, odd_tables, folder, replay):
    results_by_team = clean_results(odd_tables["race_results"]).groupBy(
        "constructor_id"
    )
    expected_df = results_by_team.agg(
        count("*").alias("result_count"),
        avg("points").alias("constructor_points_mean"),
        stddev_samp("points").alias("constructor_points_std"),
        avg("finish_position").alias("constructor_position_mean"),
        count_if(col("finish_position") == 1).alias("constructor_wins"),
    )
    assert_stream_matches_batch(
        replay("race_results", lambda: TeamRecords(spark, folder)), expected_df
    )


def test_yearly_metrics_match_batch(spark, odd_tables, folder, replay):
    def score_results(results_df):
        probability = coalesce(try_divide(lit(1), "grid"), lit(0))
        return label_winner(clean_results(results_df)).withColumn(
            "probability", probability
        )

    races_df = odd_tables["races"]
    streamed_df = replay(
        "race_results", lambda: YearlyMetrics(spark, folder, races_df), score_results
    )
    scored_df = (
        score_results(odd_tables["race_results"])
        .join(races_df, "race_id")
        .dropna(subset=["race_year"])
    )
    assert_stream_matches_batch(
        streamed_df, with_metrics(count_outcomes(scored_df, ["race_year"]))
    )


def test_standings_match_batch(odd_season, folder, replay):
    streamed_df = replay("season_results", lambda: Standings(odd_season, folder))
    assert_stream_matches_batch(streamed_df, driver_standings(odd_season))


def test_standings_start_at_zero_points_with_empty_input(
    spark, odd_season, folder, tmp_path
):
    (tmp_path / "inbox").mkdir()
    job = Standings(odd_season, folder)
    job.start(
        read_stream(spark, str(tmp_path / "inbox"), "season_results")
    ).awaitTermination()
    assert column(job.read(), "points") == [0] * odd_season.roster.count()


def test_storage_stays_bounded_across_batches(spark, folder):
    roster_rows = [
        {"roster_id": n, "league_id": 1, "driver_name": f"D{n}"} for n in range(3)
    ]
    season = Season(
        spark, {"roster": table(spark, "roster", roster_rows)}, date(2025, 10, 1)
    )
    winning_result = {"league_id": 1, "driver_name": "D1", "finish_position": "1"}
    batch_df = table(spark, "season_results", [winning_result])
    with override_slice_size(spark, 2):
        job = Standings(season, folder, changes_per_part=1, retire=True)
        job.table.upsert(job.initial(batch_df), version=0)
        tables_before = list_scratch_tables(spark)
        for batch_id in range(20):
            job.apply(batch_df, batch_id)
            assert list_scratch_tables(spark) == tables_before
            assert len(list(Path(job.table.folder).iterdir())) <= 3
    assert column(job.read(), "points", "standing") == [500, 0, 0]


def test_recent_form_matches_batch(spark, odd_season, folder, replay):
    drivers_df = (
        odd_season.results.select("league_id", "driver_name").dropna().distinct()
    )
    streamed_df = replay("season_results", lambda: RecentForm(spark, folder))
    assert_stream_matches_batch(streamed_df, with_form(drivers_df, odd_season.results))


def test_race_predictions_require_saved_model(odd_season, folder, tmp_path):
    with pytest.raises(FileNotFoundError, match="random_forest"):
        RacePredictions(odd_season, folder, str(tmp_path))
