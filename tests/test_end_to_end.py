"""End-to-end tests for model selection, the forecast pipeline and the CLI."""

import json
from datetime import date

import pytest

from formcast.cli import EXIT_NO_RESULTS, EXIT_PARTIAL_FAILURE, main
from formcast.season.standings import driver_standings
from formcast.sources.folders import latest_version
from tests.support import column, make_df, collect_sorted_tuples

SMALL_MODEL_PARAMS = {
    "gradient_boosting": {"maxIter": 4},
    "random_forest": {"numTrees": 10},
    "weighted_boosting": {"maxIter": 4},
}


def read_published_table(spark, base_dir, name):
    """Read a table from the latest version published under ``base_dir/out``."""
    return spark.read.parquet(
        f"{latest_version(spark, f'{base_dir}/out').path}/{name}.parquet"
    )


def test_train_reports_split_metrics_and_failed_models(spark, odd_dir, sets, tmp_path):
    invalid_params = json.dumps(
        {**SMALL_MODEL_PARAMS, "gradient_boosting": {"maxDepth": -1}}
    )
    path_args = [
        "--data",
        odd_dir,
        "--models",
        f"{tmp_path}/models",
        "--output",
        f"{tmp_path}/out",
    ]
    model_args = [
        "--types",
        "random_forest",
        "gradient_boosting",
        "--hyperparameters",
        invalid_params,
    ]
    extra_args = ["--format", "parquet", "--no-oversampling", "--no-tuning"]
    assert main(["train", *path_args, *model_args, *extra_args]) == EXIT_PARTIAL_FAILURE
    metrics_df = read_published_table(spark, tmp_path, "split_metrics")
    assert collect_sorted_tuples(
        metrics_df, "split_name", "row_count", "threshold"
    ) == sorted((name, sizes.rows, 0.5) for name, sizes in sets.sizes.items())
    ((model_type, cause),) = collect_sorted_tuples(
        read_published_table(spark, tmp_path, "failed_models")
    )
    assert model_type == "gradient_boosting" and "maxDepth" in cause


def test_status_reads_single_league_from_csv(spark, tmp_path, capsys):
    (tmp_path / "entries.csv").write_text(
        "driverId,driver_name,team_name\n9,Ada,Red\n4,Bo,Red\n"
    )
    (tmp_path / "season_results.csv").write_text(
        "race_name,date,position,driver_name,fastest_lap\nHill Cup,2025-03-09,1,Bo,1:20.0\n"
    )
    assert (
        main(["status", "--data", str(tmp_path), "--file", "roster=entries.csv"]) == 0
    )
    assert "|2|1|Bo|Red|26|1|" in capsys.readouterr().out.replace(" ", "")


@pytest.fixture
def one_league(model_dir, tmp_path):
    """Write a synthetic season with no archive or league column and return its CLI arguments."""
    (tmp_path / "roster.csv").write_text("driverId,driver_name\n9,Ada\n4,Bo\n")
    calendar = "entry_text\nHill Cup - Upton (9 Mar)\nSea Cup (2 Nov)\n"
    (tmp_path / "race_calendar.csv").write_text(calendar)
    overrides = "calendar_id,driver_id,grid_slot\n2,9,10\n1,4,20\n1,9,12\n"
    (tmp_path / "grid_overrides.csv").write_text(overrides)
    path_args = [
        "--data",
        str(tmp_path),
        "--models",
        model_dir,
        "--output",
        f"{tmp_path}/out",
    ]
    return [*path_args, "--today", "2025-10-01"]


def test_predict_publishes_next_and_named_races_to_same_output(
    spark, one_league, tmp_path
):
    def run_predict(*args):
        assert main(["predict", *one_league, *args]) == 0
        df = read_published_table(spark, tmp_path, "predictions")
        return collect_sorted_tuples(
            df, "race_rank", "calendar_id", "driver_name", "grid"
        )

    assert run_predict() == [(1, 2, "Bo", 2), (2, 2, "Ada", 10)]
    assert run_predict("--race", "hill cup", "--slot", "4=1") == [
        (1, 1, "Bo", 1),
        (2, 1, "Ada", 12),
    ]
    off_calendar = run_predict("--race", "Moon Cup", "--slot", "9=15", "--slot", "77=1")
    assert off_calendar == [(1, None, "Bo", 2), (2, None, "Ada", 15)]
    assert (
        main(["predict", *one_league, "--race", "Sea Cup", "--league", "8"])
        == EXIT_NO_RESULTS
    )
    assert len(list(tmp_path.glob("out/*"))) == 3


def test_slot_override_requires_league_for_multi_league_data(
    spark, odd_dir, model_dir, tmp_path
):
    path_args = [
        "--data",
        odd_dir,
        "--models",
        model_dir,
        "--output",
        f"{tmp_path}/out",
    ]
    args = [
        "predict",
        *path_args,
        "--format",
        "parquet",
        "--today",
        "2025-10-01",
        "--slot=4=77",
    ]
    assert main(args) == EXIT_NO_RESULTS
    assert main([*args, "--league", "2"]) == 0
    df = read_published_table(spark, tmp_path, "predictions")
    assert set(column(df, "league_id")) == {2} and column(df, "grid").count(77) == 1


def test_forecast_uses_selected_saved_model_without_archive(
    spark, one_league, tmp_path
):
    assert (
        main(["forecast", *one_league, "--type", "gradient_boosting"])
        == EXIT_NO_RESULTS
    )
    assert main(["forecast", *one_league, "--type", "random_forest"]) == 0
    champions_df = read_published_table(spark, tmp_path, "champions")
    assert collect_sorted_tuples(champions_df) == [
        (1, 1, 0, "random_forest", 2, "Bo", 25)
    ]
    races_df = read_published_table(spark, tmp_path, "race_by_race")
    assert collect_sorted_tuples(races_df, "roster_id", "race_points", "standing") == [
        (1, 18, 2),
        (2, 25, 1),
    ]


def test_model_is_selected_logged_exported_and_used_for_scoring(
    spark, odd_dir, tmp_path
):
    path_args = [
        "--data",
        odd_dir,
        "--models",
        f"{tmp_path}/models",
        "--output",
        f"{tmp_path}/out",
    ]

    def run_and_read(command, table_name, *args):
        assert main([command, *path_args, "--format", "parquet", *args]) == 0
        return read_published_table(spark, tmp_path, table_name)

    train_args = ["--features", "grid", "country", "--no-oversampling"]
    run_and_read(
        "search", "candidate_scores", *train_args, "--grid", '{"numTrees": [10]}'
    )
    runs_df = run_and_read(
        "run", "runs", *train_args, "--hyperparameters", json.dumps(SMALL_MODEL_PARAMS)
    )
    assert set(collect_sorted_tuples(runs_df, "run_number", "reused")) == {(1, True)}
    assert set(column(run_and_read("export", "nodes"), "feature_name")) == {
        None,
        "grid",
        "country",
    }
    assert min(column(run_and_read("backtest", "pick_accuracy"), "races_left")) == 1
    schema = "raceId int, circuitId int, driverId int, constructorId int, grid int"
    make_df(spark, schema, [(1, 1, 10, 1, 9), (1, 1, 11, 1, 1)]).write.parquet(
        f"{tmp_path}/list"
    )
    ranked_df = run_and_read("entries", "predictions", "--list", f"{tmp_path}/list")
    assert column(ranked_df, "driver_id", "race_rank") == [11, 10]
