"""Streaming jobs for the current season. Results are independent of batch order and size."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    struct,
)

from formcast.learning.bundle import load_bundle
from formcast.learning.models import RANDOM_FOREST
from formcast.operators.columns import coerce_timestamp
from formcast.operators.joins import lookup_join
from formcast.season.context import LEAGUE_KEYS, DRIVER_KEYS, Season
from formcast.season.form import mean_form_score, get_recent_results
from formcast.season.grid import (
    apply_grid_overrides,
    build_race_entries,
    with_default_grid,
)
from formcast.season.prediction import with_race_rank
from formcast.season.serving import complete_features, line_features
from formcast.season.standings import sum_points_by_name, with_standing
from formcast.sources.scratch import materialize
from formcast.sources.tables import create_local_table
from formcast.streaming.live_table import VersionedStreamTable


class Standings(VersionedStreamTable):
    """Driver standings updated from ``season_results``. Each batch re-ranks only affected leagues."""

    key = ["roster_id"]
    part_by = LEAGUE_KEYS

    def __init__(self, season: Season, base_dir: str, **storage_options):
        super().__init__(season.spark, base_dir, **storage_options)
        self.season = season

    def initial(self, empty_batch_df: DataFrame) -> DataFrame:
        points_df = self.season.roster.select(
            *self.key, *DRIVER_KEYS, lit(0).cast("bigint").alias("points")
        )
        return with_standing(points_df, "points", self.season)

    def changes(self, batch_df: DataFrame) -> DataFrame:
        batch_points_df = sum_points_by_name(batch_df, self.season).withColumnRenamed(
            "points", "gained"
        )
        leagues_df = batch_df.select(*LEAGUE_KEYS).distinct()
        existing_df = lookup_join(
            self.table.read_around(leagues_df), leagues_df, LEAGUE_KEYS, "semi"
        )
        total_points = col("points") + coalesce("gained", lit(0))
        points_df = lookup_join(existing_df, batch_points_df, DRIVER_KEYS).select(
            *self.key, *DRIVER_KEYS, total_points.alias("points")
        )
        return with_standing(points_df, "points", self.season)


class RecentForm(VersionedStreamTable):
    """Driver form updated from ``season_results``, retaining only the results used to compute it."""

    key = DRIVER_KEYS
    _KEPT = ("race_date", "race_name", "finish_position")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return coerce_timestamp(
            stream_df.select(*DRIVER_KEYS, *self._KEPT), "race_date"
        )

    def initial(self, empty_batch_df: DataFrame) -> DataFrame:
        return self._summarise(empty_batch_df)

    def changes(self, batch_df: DataFrame) -> DataFrame:
        existing_df = self.table.read_around(batch_df).join(
            batch_df.select(*DRIVER_KEYS).distinct(), DRIVER_KEYS, "left_semi"
        )
        return self._summarise(
            batch_df.unionByName(existing_df.select(*DRIVER_KEYS, inline("latest")))
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("latest")

    def _summarise(self, results_df: DataFrame) -> DataFrame:
        return (
            get_recent_results(results_df)
            .groupBy(*DRIVER_KEYS)
            .agg(
                count("*").cast("int").alias("result_count"),
                F.max("race_date").cast("date").alias("last_date"),
                mean_form_score().alias("form"),
                collect_list(struct(*self._KEPT)).alias("latest"),
            )
        )


class RacePredictions(VersionedStreamTable):
    """Win probabilities from a saved model, recomputed per race as ``grid_overrides`` arrive."""

    key = ["calendar_id", "roster_id"]
    part_by = ["calendar_id"]

    def __init__(
        self,
        season: Season,
        base_dir: str,
        model_dir: str,
        model_type: str = RANDOM_FOREST,
        **storage_options,
    ):
        super().__init__(season.spark, base_dir, **storage_options)
        self.season = season
        self.bundle = load_bundle(season.spark, model_dir, model_type)
        if self.bundle is None:
            raise FileNotFoundError(
                f"No {model_type} model has been saved in {model_dir}."
            )

    @cached_property
    def _lines(self) -> DataFrame:
        return materialize(
            with_default_grid(line_features(self.season), self.season), lasting=True
        )

    def initial(self, empty_batch_df: DataFrame) -> DataFrame:
        schema = "calendar_id bigint, roster_id bigint, grid int, win_probability double, race_rank int"
        return create_local_table(self.season.spark, schema, [])

    def changes(self, batch_df: DataFrame) -> DataFrame:
        affected_ids_df = batch_df.select("calendar_id").distinct()
        races_df = self.season.calendar.join(
            affected_ids_df, "calendar_id", "left_semi"
        ).drop("entry_text")
        # The stored grid positions already include the overrides from earlier batches.
        existing_df = self.table.read_around(affected_ids_df).select(
            *self.key, col("grid").alias("held_grid")
        )
        entries_df = (
            build_race_entries(races_df, self._lines, self.season)
            .join(
                lookup_join(existing_df, affected_ids_df, ["calendar_id"], "semi"),
                self.key,
                "left",
            )
            .withColumn("default_grid", coalesce("held_grid", "default_grid"))
        )
        features_df = complete_features(
            apply_grid_overrides(entries_df, batch_df), self.bundle.features
        )
        scored_df = self.bundle.score(features_df, "win_probability").select(
            *self.key, col("grid").cast("int"), "win_probability"
        )
        return with_race_rank(scored_df, self.season)
