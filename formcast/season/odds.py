"""Monte Carlo simulation of title odds and expected points.

A deterministic projection gives a single champion. This module simulates every remaining race many
times, with retirements, driver errors, upsets and fastest laps. Work is partitioned by league and
block of runs, and each task returns only per-driver totals, so individual runs are never shuffled.
Random draws are hashes of the seed, race and run, so partitioning and task retries do not affect
the results.

A driver error costs at most five places, so cars starting further outside the points cannot score.
Only the front of each race needs to be simulated, regardless of field size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from formcast.functions.hashes import INITIAL_HASH, extend_hash, uniform
from formcast.functions.points import PointsScale
from formcast.learning.bundle import load_bundle
from formcast.learning.models import RANDOM_FOREST
from formcast.operators.joins import lookup_join
from formcast.operators.ranking import leaderboard
from formcast.season.context import LEAGUE_KEYS, DRIVER_KEYS, Season
from formcast.season.prediction import score_races
from formcast.season.schedule import remaining_races
from formcast.season.standings import recorded_points, with_races_left
from formcast.session import add_package_to_worker_path, estimate_task_count
from formcast.sources.scratch import materialize

DEFAULT_NUM_RUNS = 1000
DEFAULT_SEED = 42

# Inclusive (min, max) ranges for places lost per driver error and position swaps per upset.
_PLACES_LOST_RANGE = (2, 5)
_SWAP_COUNT_RANGE = (1, 3)
# Relative increase in retirement probability for each place further back.
_RISK_PER_PLACE = 0.01
_LEADING_PLACES = 5
_RETIRED_SENTINEL = -1
_STARTER_COLUMNS = ("holder", "retirement_factor", "error_rate", "recorded_points")
_BLOCK_COLUMNS = ("first", "end", "leader", "lead")
# Runs per block are chosen to give about _RACES_PER_BLOCK simulated races, clamped to this range.
_RUNS_PER_BLOCK_RANGE = (100, 4096)
_RACES_PER_BLOCK = 200_000
_RACES_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class IncidentRates:
    """Probabilities of a retirement, driver error or fastest lap per car, and of an upset per race.

    ``teams`` optionally provides a ``retirement_factor`` keyed by ``league_id`` and ``team_name``,
    and ``drivers`` an ``error_rate`` keyed by ``league_id`` and ``driver_name``. Values for
    duplicate keys are averaged.
    """

    retirement: float = 0.024
    error: float = 0.1
    upset: float = 0.3
    leading_lap: float = 0.3
    other_lap: float = 0.1
    teams: DataFrame | None = None
    drivers: DataFrame | None = None


def title_odds(
    season: Season,
    entries: DataFrame,
    score: str,
    runs: int = DEFAULT_NUM_RUNS,
    seed: int = DEFAULT_SEED,
    incidents: IncidentRates = IncidentRates(),
) -> DataFrame:
    """Estimate ``mean_points`` and ``title_share`` for every roster row.

    Each race starts in descending ``score`` order. Rows with the same driver name all show that
    driver's points, but only the first is credited with titles. A row with a null name occupies a
    position but scores no points. Ties are broken by roster order.
    """
    if runs < 1:
        raise ValueError("Title odds need at least one run.")
    first_roster_ids = season.roster.groupBy(*DRIVER_KEYS).agg(
        F.min("roster_id").alias("holder")
    )
    current_points = recorded_points(season).withColumnRenamed(
        "points", "recorded_points"
    )
    roster = materialize(lookup_join(current_points, first_roster_ids, DRIVER_KEYS))
    race_starters = materialize(
        _select_relevant_starters(
            entries, score, _with_incident_rates(roster, incidents), season.scale
        )
    )
    ranking_key = struct("recorded_points", -col("roster_id"))
    leaders = roster.groupBy(*LEAGUE_KEYS).agg(
        max_by("roster_id", ranking_key).alias("leader"),
        F.max("recorded_points").alias("lead"),
    )
    block_totals = _simulate_blocks(
        _split_into_run_blocks(race_starters, leaders, runs, seed),
        incidents,
        season.scale,
    )
    totals = materialize(
        block_totals.union(leaders.select("leader", lit(0), lit(runs)))
        .groupBy("holder")
        .agg(F.sum("earned").alias("earned"), F.sum("titles").alias("titles"))
    )

    titles = totals.select(col("holder").alias("roster_id"), "titles")
    roster_totals = lookup_join(
        lookup_join(roster, totals.drop("titles"), ["holder"]), titles, ["roster_id"]
    )
    return with_races_left(
        roster_totals.fillna(0, ["earned", "titles"]), season
    ).select(
        "roster_id",
        *DRIVER_KEYS,
        "recorded_points",
        "races_left",
        (col("recorded_points") + col("earned") / runs).alias("mean_points"),
        (col("titles") / runs).alias("title_share"),
    )


def forecast_title_odds(
    season: Season, model_dir: str, model_type: str = RANDOM_FOREST, **options
) -> DataFrame | None:
    """Run ``title_odds`` using a saved model's ranking as each race's starting order.

    Return None if there is no saved model.
    """
    bundle = load_bundle(season.spark, model_dir, model_type)
    if bundle is None:
        return None
    scored = score_races(bundle, season, remaining_races(season))
    return title_odds(season, scored, "win_probability", **options)


def _with_incident_rates(roster: DataFrame, incidents: IncidentRates) -> DataFrame:
    for overrides, join_keys, rate_col, default in (
        (incidents.teams, [*LEAGUE_KEYS, "team_name"], "retirement_factor", 1.0),
        (incidents.drivers, DRIVER_KEYS, "error_rate", float(incidents.error)),
    ):
        if overrides is None:
            roster = roster.withColumn(rate_col, lit(default))
        else:
            avg_rates = overrides.groupBy(*join_keys).agg(avg(rate_col).alias(rate_col))
            roster = lookup_join(roster, avg_rates, join_keys).fillna(
                default, [rate_col]
            )
    return roster.select("roster_id", *LEAGUE_KEYS, *_STARTER_COLUMNS)


def _select_relevant_starters(
    entries: DataFrame, score: str, rates: DataFrame, scale: PointsScale
) -> DataFrame:
    """Collect the entries that can affect each race's points into a sorted ``starters`` array."""
    top_n = len(scale.places) + _PLACES_LOST_RANGE[1]
    top_entries = leaderboard(
        entries, ["calendar_id"], [desc(score), "roster_id"], top_n, "place"
    )
    starters = sort_array(collect_list(struct("place", *_STARTER_COLUMNS)))
    return (
        lookup_join(
            top_entries.select("calendar_id", "roster_id", "place"),
            rates,
            ["roster_id"],
        )
        .groupBy("calendar_id")
        .agg(starters.alias("starters"), collect_set("league_id").alias("league_id"))
        .withColumn("league_id", explode("league_id"))
    )


def _split_into_run_blocks(
    race_starters: DataFrame, leaders: DataFrame, runs: int, seed: int
) -> DataFrame:
    """Explode each race into one row per block of runs, with a per-race seed in ``lot``.

    A block covers the runs from ``first`` (inclusive) to ``end`` (exclusive).
    """
    num_partitions = estimate_task_count(
        race_starters.sparkSession, race_starters.count() * runs, _RACES_PER_BLOCK
    )
    min_runs, max_runs = map(lit, _RUNS_PER_BLOCK_RANGE)
    block_size = least(
        greatest(ceil(_RACES_PER_BLOCK / count("*")), min_runs), max_runs
    )
    leagues = (
        race_starters.groupBy(*LEAGUE_KEYS)
        .agg(block_size.alias("length"))
        .join(leaders, LEAGUE_KEYS)
    )
    return (
        lookup_join(race_starters, leagues, LEAGUE_KEYS, "inner")
        .withColumn("first", explode(sequence(lit(0), lit(runs - 1), "length")))
        .withColumn("end", least(col("first") + col("length"), lit(runs)))
        .withColumn("lot", xxhash64(lit(seed), "calendar_id"))
        .repartition(num_partitions, *LEAGUE_KEYS, "first")
    )


def _simulate_blocks(
    blocks: DataFrame, incidents: IncidentRates, scale: PointsScale
) -> DataFrame:
    """Simulate each block and return the points ``earned`` and ``titles`` delta per ``holder``.

    The deltas are relative to the current leader winning every run. The leader loses only the runs
    in which a scoring driver overtakes them in the standings.
    """
    scalar_rates = replace(incidents, teams=None, drivers=None)

    def simulate_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        earned, current_points = defaultdict(int), {}
        for batch in batches:
            first_run, end_run, leader_id, leader_points = (
                batch[name][0].as_py() for name in _BLOCK_COLUMNS
            )
            runs = np.arange(first_run, end_run, dtype=np.int32)
            chunk_size = _RACES_PER_BATCH // len(runs)
            for races in (
                batch[start : start + chunk_size]
                for start in range(0, len(batch), chunk_size)
            ):
                starters = races["starters"].flatten()
                points = _simulate_race_points(races, runs, scalar_rates, scale)
                starter_ids = starters.field("holder").to_pylist()
                current_points.update(
                    zip(starter_ids, starters.field("recorded_points").to_pylist())
                )
                for starter_id, starter_points in zip(starter_ids, points):
                    earned[starter_id] += starter_points
        earned[leader_id] += np.zeros(len(runs), np.int64)
        current_points[leader_id] = leader_points
        roster_ids = sorted(earned.keys() - {None})
        totals = np.stack([current_points[x] + earned[x] for x in roster_ids])
        leader_idx = roster_ids.index(leader_id)
        totals[leader_idx] = totals[leader_idx].clip(min=leader_points)
        title_deltas = np.bincount(totals.argmax(axis=0), minlength=len(roster_ids))
        title_deltas[leader_idx] -= len(runs)
        earned_totals = [float(earned[roster_id].sum()) for roster_id in roster_ids]
        yield pa.record_batch(
            {"holder": roster_ids, "earned": earned_totals, "titles": title_deltas}
        )

    add_package_to_worker_path(blocks.sparkSession)
    output_schema = "holder bigint, earned double, titles bigint"
    return blocks.groupBy(*LEAGUE_KEYS, "first").applyInArrow(
        simulate_block, output_schema
    )


def _simulate_race_points(
    races: pa.RecordBatch,
    runs: np.ndarray,
    incidents: IncidentRates,
    scale: PointsScale,
) -> np.ndarray:
    """Simulate the races and return a points matrix of shape (starters, runs)."""
    starters = races["starters"].flatten()
    field_sizes = races["starters"].value_lengths().to_numpy()
    seeds = extend_hash(
        INITIAL_HASH,
        extend_hash(races["lot"].to_numpy().view(np.uint64)[:, None], runs).ravel(),
    )
    # Matrix of starter indices, with one row per place and one column per (race, run) pair.
    # Empty places are treated as retired.
    places = np.arange(field_sizes.max())[:, None]
    order = np.where(
        places < field_sizes,
        field_sizes.cumsum() - field_sizes + places,
        _RETIRED_SENTINEL,
    )
    order = order.repeat(len(runs), axis=1)
    field_sizes = field_sizes.repeat(len(runs))
    retirement_factors, error_rates = (
        np.append(starters.field(name).to_numpy(zero_copy_only=False), np.nan)
        for name in ("retirement_factor", "error_rate")
    )
    num_scoring_places = min(len(scale.places), len(order))
    for place in range(num_scoring_places):
        retirement_probs = (
            incidents.retirement * (1 + _RISK_PER_PLACE * place) * retirement_factors
        )
        is_retired = (
            _draw_uniform(seeds, f"retires {place}") < retirement_probs[order[place]]
        )
        error_idx = np.flatnonzero(
            ~is_retired
            & (_draw_uniform(seeds, f"errs {place}") < error_rates[order[place]])
        )
        order[place, is_retired] = _RETIRED_SENTINEL
        places_lost = _draw_integer(
            seeds[error_idx], f"lost {place}", *_PLACES_LOST_RANGE
        )
        new_places = np.minimum(place + places_lost, field_sizes[error_idx] - 1)
        for pos in range(place, new_places.max(initial=place)):
            _swap_positions(order, error_idx[new_places > pos], pos, pos + 1)

    upset_idx = np.flatnonzero(_draw_uniform(seeds, "upset") < incidents.upset)
    swap_counts = _draw_integer(seeds[upset_idx], "swaps", *_SWAP_COUNT_RANGE)
    for swap in range(_SWAP_COUNT_RANGE[1]):
        active_idx = upset_idx[swap_counts > swap]
        last_place = np.minimum(field_sizes[active_idx], num_scoring_places) - 1
        _swap_positions(
            order,
            active_idx,
            *(
                _draw_integer(seeds[active_idx], f"swap {swap} {side}", 0, last_place)
                for side in "ab"
            ),
        )

    # The extra last row absorbs the points for retired or empty places and is dropped on return.
    points = np.zeros(
        (len(starters) + 1, len(runs)), type(sum(scale.places) + scale.lap_bonus)
    )
    lap_seeds = extend_hash(seeds, "lap")
    run_idx = np.tile(np.arange(len(runs)), len(races))
    for place, place_points in enumerate(scale.places[:num_scoring_places]):
        fastest_lap_prob = (
            incidents.leading_lap if place < _LEADING_PLACES else incidents.other_lap
        )
        has_fastest_lap = (
            _draw_uniform(lap_seeds, np.array([place], np.int32)) < fastest_lap_prob
        )
        points[order[place], run_idx] = place_points + has_fastest_lap * scale.lap_bonus
    return points[:-1]


def _swap_positions(
    order: np.ndarray,
    race_idx: np.ndarray,
    pos_a: int | np.ndarray,
    pos_b: int | np.ndarray,
) -> None:
    order[pos_a, race_idx], order[pos_b, race_idx] = (
        order[pos_b, race_idx],
        order[pos_a, race_idx],
    )


def _draw_uniform(seeds: np.ndarray, salt: str | np.ndarray) -> np.ndarray:
    return uniform(extend_hash(seeds, salt))


def _draw_integer(
    seeds: np.ndarray, salt: str, low: int, high: int | np.ndarray
) -> np.ndarray:
    return low + (_draw_uniform(seeds, salt) * (high - low + 1)).astype(int)
