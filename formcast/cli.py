"""Train race-winner models and forecast championships from a folder of tables."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from formcast.features import ALL_FEATURES, PRE_RACE_FEATURES
from formcast.history.entries import ENTRY_LIST
from formcast.learning.bundle import load_bundle, save_bundle
from formcast.learning.export import ModelTables
from formcast.learning.models import MODEL_TYPES, RANDOM_FOREST
from formcast.learning.runs import Request, RunLog
from formcast.learning.search import build_param_grid, search_hyperparameters
from formcast.learning.splits import BENCHMARK_SPLITS, YearSplits
from formcast.learning.training import evaluate_splits
from formcast.learning.training_sets import TrainingSets, materialize_features
from formcast.operators.columns import resolve_columns
from formcast.plans import archive_forecasts
from formcast.plans.model_choice import ModelChoice, compare_models
from formcast.plans.season_forecast import load_files, tables_to_forecast
from formcast.season import grid, prediction, requests, schedule, standings
from formcast.season.context import Season
from formcast.season.odds import DEFAULT_NUM_RUNS, DEFAULT_SEED, forecast_title_odds
from formcast.season.projection import Projection
from formcast.session import build_session
from formcast.sources.csv_files import load_archive, load_season, read_fields
from formcast.sources.folders import new_version
from formcast.sources.layouts import CSV, FORMATS, PARQUET
from formcast.sources.merging import merge_folder
from formcast.sources.schemas import SCHEMAS, to_camel_case
from formcast.sources.tables import ParquetTables, Tables, create_local_table

log = logging.getLogger(__name__)

# Result tables by name. There are none if a saved model or a league's roster is missing.
Report = dict[str, DataFrame]

EXIT_NO_RESULTS = 1
EXIT_PARTIAL_FAILURE = 3

_FAILED_MODELS = "failed_models"
# A printed table is sorted by those of these columns that it has.
_DISPLAY_ORDER = (
    "league_id",
    "calendar_id",
    "standing",
    "race_rank",
    "importance_rank",
)


def train(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Train, save and compare winner models, and measure each on all three splits."""
    sets = _build_training_sets(spark, args)
    choice = compare_models(
        sets,
        args.models,
        args.types,
        args.resume,
        args.hyperparameters,
        args.oversample,
        args.tune,
    )
    print(f"Best model: {choice.best_bundle}")
    measured = (
        evaluate_splits(bundle, sets, args.oversample).select(
            lit(name).alias("model_type"), "*"
        )
        for name, bundle in choice.bundles.items()
    )
    return {
        "models": choice.metrics,
        "split_metrics": reduce(DataFrame.union, measured),
        "feature_importance": choice.bundles[choice.best_type].importance_table(spark),
        **_build_failure_report(spark, choice),
    }


def run(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Train one model unless the saved one is current, and add its metrics to the run log."""
    runs = RunLog(spark, args.models)
    settings = (args.hyperparameters or {}).get(args.type, {})
    runs.run(
        _build_training_sets(spark, args),
        Request(args.type, args.oversample, args.tune, settings),
    )
    return {"runs": runs.read()}


def search(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Try every combination of some settings, and save the model that validates best."""
    sets = _build_training_sets(spark, args)
    found = search_hyperparameters(
        sets, build_param_grid(**args.grid), args.type, args.oversample
    )
    print(
        f"Saved {save_bundle(found.bundle, args.models)} with {found.candidates[found.best]}"
    )
    return {"candidate_scores": found.report()}


def export(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Write the saved models as tables, with the training rows that reach each node."""
    bundles = list(
        filter(None, (load_bundle(spark, args.models, name) for name in args.types))
    )
    if not bundles:
        return {}
    table = materialize_features(_load_tables(spark, args, load_archive))
    tables = ModelTables.of(
        bundles, table.filter(col("race_year").between(*args.train_years))
    )
    return {"nodes": tables.nodes, "preprocessing": tables.preprocessing}


def backtest(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Replay a saved model's title forecast before every race of the test years."""
    bundle = load_bundle(spark, args.models, args.type)
    if bundle is None:
        return {}
    archive = _load_tables(spark, args, load_archive)
    replayed = archive_forecasts.backtest_championship(bundle, archive, args.test_years)
    return {
        "forecasts": replayed,
        "pick_accuracy": archive_forecasts.pick_accuracy(replayed),
    }


def entries(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Rank an entry list with a saved model, by each driver's and team's archived history."""
    bundle = load_bundle(spark, args.models, args.type)
    if bundle is None:
        return {}
    listed = (
        read_fields(spark, args.list)
        if args.format == CSV
        else spark.read.parquet(args.list)
    )
    listed = resolve_columns(
        listed, {name: [to_camel_case(name)] for name in ENTRY_LIST}
    )
    archive = _load_tables(spark, args, load_archive)
    return {"predictions": archive_forecasts.predict_entries(bundle, listed, archive)}


def merge(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Merge a folder of files whose headers differ into one table."""
    rows, skipped = merge_folder(spark, args.data, args.table, args.format)
    names = create_local_table(spark, "source_file string", list(zip(skipped)))
    return {args.table: rows, "skipped_files": names}


def forecast(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Forecast every league with the best model, training what is missing, or with a saved one."""
    if args.type:
        ahead = prediction.SeasonForecast.of(
            _build_season(spark, args), args.models, args.type
        )
        if ahead is None:
            log.error(
                "The %s model is not trained, so there is no forecast.", args.type
            )
            return {}
        return {
            **_build_standings_report(ahead.final(), args.type),
            "race_by_race": ahead.race_by_race(),
        }
    tables = _load_tables(spark, args, load_files)
    whole = tables_to_forecast(
        spark, tables, args.models, args.today, args.features, args.hyperparameters
    )
    return _build_standings_report(
        whole.projection, whole.choice.best_type
    ) | _build_failure_report(spark, whole.choice)


def odds(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Estimate title chances from a saved model, allowing for retirements, errors and upsets."""
    season = _build_season(spark, args)
    found = forecast_title_odds(
        season, args.models, args.type, runs=args.runs, seed=args.seed
    )
    return {} if found is None else {"title_odds": found}


def predict(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Rank the drivers of each league's next race, or of any named one, with a saved model."""
    season = _build_season(spark, args)
    league = args.league
    if league is None and (args.race or args.slot):
        leagues = season.roster.select("league_id").distinct().take(2)
        if len(leagues) != 1:
            log.error(
                "Race names and driver ids count within one league; name it with --league."
            )
            return {}
        league = leagues[0].league_id
    if args.race:
        question = (league, args.race, dict(args.slot), args.type)
        answer = requests.predict_named_race(season, args.models, *question)
        return {} if answer is None else {"predictions": answer}
    season = season if league is None else season.of_league(league)
    races = season.calendar if args.all_races else schedule.next_races(season)
    season = grid.with_grid_overrides(season, races, dict(args.slot))
    ranked = prediction.predict_race_winners(season, args.models, args.type, races)
    return {} if ranked is None else {"predictions": ranked}


def consensus(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Show every saved model's pick for each race."""
    picks = prediction.model_consensus(_build_season(spark, args), args.models)
    return {} if picks is None else {"consensus": picks}


def status(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Show the calendar and today's standings. This needs no model."""
    season = _build_season(spark, args)
    return {
        "calendar": schedule.parse_calendar(season),
        "driver_standings": standings.driver_standings(season),
        "team_standings": standings.team_standings(
            standings.recorded_points(season), season
        ),
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status: 0, or one of the two named above.

    All tables of a run appear together, as a new numbered folder inside ``--output``.
    """
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("formcast").setLevel(logging.INFO)
    spark = build_session()
    report = args.command(spark, args)
    if not report:
        return EXIT_NO_RESULTS
    if args.output:
        with new_version(spark, args.output, args.command.__name__) as folder:
            for name, rows in report.items():
                rows.write.parquet(f"{folder}/{name}.parquet")
        print(f"Results: {folder}")
    else:
        for name, rows in report.items():
            order = [column for column in _DISPLAY_ORDER if column in rows.columns]
            print(name)
            rows.orderBy(order or rows.columns[:2]).show(truncate=False)
    return EXIT_PARTIAL_FAILURE if _FAILED_MODELS in report else 0


def _build_standings_report(projection: Projection, model_type: str) -> Report:
    return {
        "champions": projection.champions(model_type),
        "driver_standings": projection.drivers(),
        "team_standings": projection.teams(),
        "podiums": projection.podiums(),
    }


def _build_failure_report(spark: SparkSession, choice: ModelChoice) -> Report:
    causes = list(choice.failed.items())
    layout = "model_type string, cause string"
    return {_FAILED_MODELS: create_local_table(spark, layout, causes)} if causes else {}


def _load_tables(
    spark: SparkSession, args: argparse.Namespace, load_csv: Callable
) -> Tables:
    if args.format == PARQUET:
        return ParquetTables(spark, args.data)
    return load_csv(spark, args.data, dict(args.file), args.line_breaks)


def _build_training_sets(spark: SparkSession, args: argparse.Namespace) -> TrainingSets:
    table = materialize_features(_load_tables(spark, args, load_archive))
    splits = YearSplits(args.train_years, args.val_years, args.test_years)
    return TrainingSets(table, splits, args.features, args.exact_neighbours)


def _build_season(spark: SparkSession, args: argparse.Namespace) -> Season:
    return Season(spark, _load_tables(spark, args, load_season), args.today)


def _driver_slot(text: str) -> tuple[int, int]:
    driver_id, slot = text.split("=")
    return int(driver_id), int(slot)


def _year_range(text: str) -> tuple[int, int]:
    first, _, last = text.partition("-")
    return int(first), int(last or first)


def _table_file(text: str) -> tuple[str, str]:
    table, file = text.split("=", 1)
    return table, file


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("formcast", description=__doc__)
    choices = parser.add_subparsers(required=True)
    parsers = {}
    training = [train, run, search]
    with_models = [
        *training,
        export,
        backtest,
        entries,
        forecast,
        odds,
        predict,
        consensus,
    ]
    for command in (*with_models, status, merge):
        parsers[command] = choices.add_parser(command.__name__, help=command.__doc__)
        parsers[command].set_defaults(command=command)

    def option(commands, flag: str, **settings) -> None:
        for command in commands:
            parsers[command].add_argument(flag, **settings)

    def switch_off(commands, flag: str, name: str, purpose: str) -> None:
        option(commands, flag, dest=name, action="store_false", help=purpose)

    option(
        parsers,
        "--data",
        required=True,
        help="folder with one <table>.<format> per table",
    )
    option(parsers, "--format", choices=FORMATS, default=CSV)
    option(
        parsers,
        "--output",
        help="folder for the results as Parquet (default: print a preview)",
    )
    option(
        parsers,
        "--file",
        action="append",
        default=[],
        type=_table_file,
        metavar="TABLE=FILE",
        help="read a table from a CSV file of another name",
    )
    switch_off(
        parsers,
        "--no-line-breaks",
        "line_breaks",
        "no quoted CSV field has a line break",
    )
    option(with_models, "--models", required=True, help="model folder")
    option(
        [forecast, odds, predict, consensus, status],
        "--today",
        type=date.fromisoformat,
        default=date.today(),
        help="the day on which to look at the season, as yyyy-mm-dd",
    )
    option(
        [*training, forecast],
        "--pre-race-features",
        dest="features",
        action="store_const",
        const=PRE_RACE_FEATURES,
        default=ALL_FEATURES,
        help="leave out the feature that is known only after the race",
    )
    option(training, "--features", nargs="+", choices=ALL_FEATURES, metavar="FEATURE")
    option(
        [train, run, forecast],
        "--hyperparameters",
        type=json.loads,
        help='settings by model type, such as {"random_forest": {"numTrees": 50}}',
    )
    option(
        [search],
        "--grid",
        type=json.loads,
        required=True,
        help='such as {"maxDepth": [4, 6]}',
    )
    option(
        [train, export], "--types", nargs="+", choices=MODEL_TYPES, default=MODEL_TYPES
    )
    option(
        [train],
        "--resume",
        action="store_true",
        help="keep saved models that are current",
    )
    switch_off(training, "--no-oversampling", "oversample", "add no synthetic winners")
    switch_off(
        training, "--approximate-neighbours", "exact_neighbours", "oversample faster"
    )
    switch_off([train, run], "--no-tuning", "tune", "keep the threshold at 0.5")
    for name, years in BENCHMARK_SPLITS._asdict().items():
        commands = training + {"train": [export], "val": [], "test": [backtest]}[name]
        option(
            commands,
            f"--{name}-years",
            type=_year_range,
            default=years,
            metavar="FIRST-LAST",
        )
    one_model = [run, search, backtest, entries, odds, predict]
    option(one_model, "--type", choices=MODEL_TYPES, default=RANDOM_FOREST)
    option(
        [entries],
        "--list",
        required=True,
        help=f"file with columns {', '.join(ENTRY_LIST)}",
    )
    option(
        [odds],
        "--runs",
        type=int,
        default=DEFAULT_NUM_RUNS,
        help="how often to play the remaining races",
    )
    option([odds], "--seed", type=int, default=DEFAULT_SEED)
    option([merge], "--table", choices=SCHEMAS, default="season_results")
    option(
        [predict],
        "--league",
        type=int,
        help="needed for --race and --slot among many leagues",
    )
    option(
        [forecast],
        "--type",
        choices=MODEL_TYPES,
        help="use this saved model; needs no archive",
    )
    option(
        [predict],
        "--slot",
        action="append",
        default=[],
        type=_driver_slot,
        metavar="DRIVER_ID=SLOT",
        help="start a driver from this slot",
    )
    races = parsers[predict].add_mutually_exclusive_group()
    races.add_argument(
        "--race", metavar="TITLE", help="score this race, on the calendar or not"
    )
    races.add_argument(
        "--all-races", action="store_true", help="score the whole calendar"
    )
    return parser
