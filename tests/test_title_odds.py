"""Tests for title odds against a sequential reference simulation. All test data is synthetic."""

import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from formcast import cli
from formcast.season.context import Season
from formcast.season.odds import IncidentRates, forecast_title_odds, title_odds
from formcast.season.schedule import remaining_races
from tests.support import make_df, table

FIELD_SIZE = 20
ZERO_INCIDENT_RATES = dict.fromkeys(
    ["retirement", "error", "upset", "leading_lap", "other_lap"], 0.0
)


@pytest.fixture(scope="module")
def season(spark):
    roster_rows = [
        (roster_id, 1, f"driver {roster_id}", "Red") for roster_id in range(FIELD_SIZE)
    ]
    roster_rows += [(20, 2, None, None), (21, 2, "Ada", "Red"), (22, 2, "Bo", "Blue")]
    roster_rows += [(23, 2, "Ada", "Red"), (24, 3, "Cy", None), (25, 3, "Di", None)]
    calendar_rows = [
        (1, 1, "Hill Cup (2 Nov)"),
        (2, 1, "Bay Cup (9 Nov)"),
        (3, 2, "Hill Cup (9 Nov)"),
    ]
    result_rows = [(1, None, None, "5", "driver 1"), (3, None, None, "1", "Di")]
    roster_schema = (
        "roster_id long, league_id long, driver_name string, team_name string"
    )
    tables = {
        "roster": make_df(spark, roster_schema, roster_rows),
        "race_calendar": table(spark, "race_calendar", calendar_rows),
        "season_results": table(spark, "season_results", result_rows),
    }
    return Season(spark, tables, date(2025, 10, 1))


def collect_title_odds(season, partitions=1, **options):
    entries_df = (
        remaining_races(season).join(season.roster, "league_id").repartition(partitions)
    )
    odds_df = title_odds(
        season, entries_df.withColumn("score", -col("roster_id")), "score", **options
    )
    return odds_df.toPandas().set_index("roster_id").sort_index()


def simulate_reference_race(rng, scale):
    order = list(range(FIELD_SIZE))
    retired = set()
    points = np.zeros(FIELD_SIZE)
    for position in range(FIELD_SIZE):
        if rng.random() < 0.024 * (1 + position / 100):
            retired.add(order[position])
        elif rng.random() < 0.1:
            order.insert(position + rng.randint(2, 5), order.pop(position))
    for _ in range(rng.randint(1, 3) if rng.random() < 0.3 else 0):
        i, j = rng.randrange(10), rng.randrange(10)
        order[i], order[j] = order[j], order[i]
    for position, (roster_id, position_points) in enumerate(zip(order, scale.places)):
        if roster_id not in retired:
            points[roster_id] = position_points + (
                rng.random() < (0.3 if position < 5 else 0.1)
            )
    return points


def test_odds_match_reference_simulation_and_are_deterministic(season):
    runs, rng = 20_000, random.Random(0)
    totals = np.array(
        [simulate_reference_race(rng, season.scale) for _ in range(2 * runs)]
    )
    totals = totals[:runs] + totals[runs:] + 10 * (np.arange(FIELD_SIZE) == 1)
    odds = collect_title_odds(season, runs=runs)
    for metric, samples in ("mean_points", totals), (
        "title_share",
        np.eye(FIELD_SIZE)[totals.argmax(1)],
    ):
        tolerance = 5 * np.sqrt(2 * samples.var(axis=0) / runs) + 0.002
        assert (
            abs(odds[metric].to_numpy()[:FIELD_SIZE] - samples.mean(axis=0))
            <= tolerance
        ).all()
    assert np.allclose(odds.groupby("league_id").title_share.sum(), 1)
    assert odds.equals(collect_title_odds(season, partitions=3, runs=runs))


def test_guaranteed_incidents_match_hand_computed_results(spark, season):
    team_rows = [(1, "Red", 0.0), (2, "Red", 0.0), (2, "Blue", 1e12)]
    overrides = {
        "retirement": 1e-12,
        "teams": make_df(
            spark,
            "league_id long, team_name string, retirement_factor double",
            team_rows,
        ),
        "drivers": make_df(
            spark,
            "league_id long, driver_name string, error_rate double",
            [(2, "Ada", 1.0)],
        ),
    }
    odds = collect_title_odds(
        season, runs=130, incidents=IncidentRates(**ZERO_INCIDENT_RATES | overrides)
    )
    assert odds.mean_points.tolist()[:3] == [50, 46, 30]
    # The first Ada drops to last. Bo moves up to an already processed position, so cannot retire.
    assert odds.mean_points.tolist()[FIELD_SIZE:] == [0, 27, 18, 27, 0, 25]
    assert odds.races_left.tolist()[FIELD_SIZE:] == [1, 1, 1, 1, 0, 0]
    assert odds.index[odds.title_share == 1].tolist() == [0, 21, 25]
    without_errors = collect_title_odds(
        season,
        runs=1,
        incidents=IncidentRates(**ZERO_INCIDENT_RATES | overrides | {"drivers": None}),
    )
    assert without_errors.mean_points.tolist()[FIELD_SIZE:] == [0, 30, 0, 30, 0, 25]


def test_materialized_tables_do_not_grow_with_run_count(season, stored_rows):
    odds = collect_title_odds(season, runs=5000)
    assert max(stored_rows) <= season.roster.count()
    assert np.allclose(odds.groupby("league_id").title_share.sum(), 1)


def test_forecast_uses_saved_model_or_returns_none(odd_season, model_dir):
    assert forecast_title_odds(odd_season, model_dir, "gradient_boosting") is None
    odds = forecast_title_odds(odd_season, model_dir, runs=50).toPandas()
    assert len(odds) == odd_season.roster.count()
    assert np.allclose(odds.groupby("league_id").title_share.sum(), 1)


def test_cli_prints_title_odds(odd_dir, model_dir, capsys):
    options = ["--data", str(odd_dir), "--format", "parquet", "--models", model_dir]
    assert cli.main(["odds", *options, "--today", "2025-10-01", "--runs", "10"]) == 0
    assert "title_share" in capsys.readouterr().out
