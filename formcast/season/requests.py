"""Score what-if prediction requests: win probabilities for a race with custom grid slots."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from formcast.functions.text import title_key
from formcast.learning.bundle import ModelBundle, load_bundle
from formcast.learning.models import RANDOM_FOREST
from formcast.operators.joins import JoinKeyStats, join_many_to_many, lookup_join
from formcast.operators.ranking import with_row_number
from formcast.season.context import LEAGUE_KEYS, ROSTER_COLUMNS, Season
from formcast.season.grid import apply_grid_overrides, with_default_grid
from formcast.season.schedule import NameKeyFunc, parse_calendar
from formcast.season.serving import complete_features, line_features
from formcast.sources.tables import create_local_table

log = logging.getLogger(__name__)


def score_prediction_requests(
    bundle: ModelBundle, season: Season, requests: DataFrame, slots: DataFrame
) -> DataFrame:
    """Score every roster row in each request's league, with and without the requested grid slots.

    ``requests`` has a unique ``request_id``, a ``league_id`` and a ``race_name``. The name resolves
    to the league's first calendar entry with that exact name, falling back to the first with the
    same title. An unmatched race has a null ``calendar_id`` and starts in roster order. ``slots``
    has a ``grid_slot`` per ``request_id`` and ``driver_id``. Slots for unknown drivers are ignored,
    and all other drivers keep their positions. The season's tables are not modified.
    """
    roster_features = with_default_grid(line_features(season), season)
    race_feature_cols = [
        x
        for x in bundle.features
        if x in {*season.calendar.columns} - {*roster_features.columns}
    ]
    races = _with_calendar_id(
        requests.select("request_id", *LEAGUE_KEYS, "race_name"), season
    )
    if race_feature_cols:
        races = lookup_join(
            races,
            season.calendar.select("calendar_id", *race_feature_cols),
            ["calendar_id"],
        )
    key_stats = JoinKeyStats.take([requests, season.roster], LEAGUE_KEYS)
    entries = join_many_to_many(
        {"request_id": races, "roster_id": roster_features}, key_stats, "inner"
    )

    slot_keys = ["request_id", "driver_id"]
    requested_slots = slots.groupBy(*slot_keys).agg(F.max("grid_slot").alias("asked"))
    entries = lookup_join(
        apply_grid_overrides(entries, season.overrides), requested_slots, slot_keys
    )
    grid_feature_cols = ["grid", *{"qual_position_avg"} - {*entries.columns}]
    baseline_features = complete_features(
        entries.withColumn("base_grid", col("grid")), bundle.features
    )
    scenario_features = bundle.score(baseline_features, "base_probability").withColumns(
        dict.fromkeys(grid_feature_cols, coalesce("asked", "base_grid").cast("double"))
    )
    scored = bundle.score(scenario_features, "win_probability").select(
        "request_id",
        "calendar_id",
        *ROSTER_COLUMNS[:2],
        "race_name",
        *ROSTER_COLUMNS[2:],
        "base_grid",
        col("grid").cast("int"),
        "base_probability",
        "win_probability",
    )
    order_by = [-col("win_probability"), "roster_id"]
    return with_row_number(
        scored, ["request_id"], order_by, "race_rank", season.field_bound
    )


def predict_named_race(
    season: Season,
    model_dir: str,
    league_id: int,
    race_name: str,
    slots: Mapping[int, int] | None = None,
    model_type: str = RANDOM_FOREST,
) -> DataFrame | None:
    """Score a single request, where ``slots`` maps ``driver_id`` to grid slot.

    Return None if the league has no roster or there is no saved model.
    """
    spark = season.spark
    league = season.of_league(league_id)
    if league.roster.isEmpty():
        log.warning("League %d has no roster.", league_id)
        return None
    bundle = load_bundle(spark, model_dir, model_type)
    if bundle is None:
        return None
    request_df = create_local_table(
        spark, "league_id bigint, race_name string", [(league_id, race_name)]
    )
    slots_df = create_local_table(
        spark, "driver_id bigint, grid_slot int", list((slots or {}).items())
    )
    tables = (
        table.withColumn("request_id", lit(1)) for table in (request_df, slots_df)
    )
    return score_prediction_requests(bundle, league, *tables).drop("request_id")


def _with_calendar_id(requests: DataFrame, season: Season) -> DataFrame:
    def with_first_match(
        df: DataFrame, key_func: NameKeyFunc, output_col: str
    ) -> DataFrame:
        race_key = key_func(col("race_name")).alias("race_key")
        grouped_calendar = parse_calendar(season).groupBy(*LEAGUE_KEYS, race_key)
        first_calendar_ids = grouped_calendar.agg(
            F.min("calendar_id").alias(output_col)
        )
        return lookup_join(
            df.select("*", race_key), first_calendar_ids, [*LEAGUE_KEYS, "race_key"]
        ).drop("race_key")

    matched = with_first_match(
        with_first_match(requests, lambda name: name, "by_name"), title_key, "by_title"
    )
    return matched.select(
        *requests.columns, coalesce("by_name", "by_title").alias("calendar_id")
    )
