"""Streaming jobs over ``race_results``. Results are independent of batch order and size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    desc,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from formcast.evaluation.metrics import (
    DEFAULT_THRESHOLD,
    OUTCOMES,
    count_outcomes,
    with_metrics,
)
from formcast.features import CATEGORICAL_FEATURES
from formcast.history.driver_form import FORM_FEATURES, LONG_WINDOW, form_measures
from formcast.history.results import (
    RESULT_NUMERIC_COLUMNS,
    clean_results,
    label_winner,
    join_dimensions,
)
from formcast.history.team_record import (
    TEAM_KEY,
    derive_team_features,
    fill_cold_start,
    aggregate_record,
)
from formcast.operators.columns import alias_columns
from formcast.operators.ranking import leaderboard
from formcast.sources.tables import Tables
from formcast.streaming.live_table import (
    VersionedStreamTable,
    create_checkpointed_writer,
)


class EnrichedResults:
    """Cleaned results joined to their dimensions, appended through Spark's exactly-once file sink."""

    def __init__(self, spark: SparkSession, folder: str, dimensions: Tables):
        self.spark = spark
        self.folder = folder
        self.dimensions = dimensions

    def start(
        self, race_results: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. See ``create_checkpointed_writer`` for the trigger interval."""
        keys = ["result_id", "race_id", "driver_id", "league_id", "race_year"]
        results_df = label_winner(clean_results(race_results))
        enriched_df = join_dimensions(
            results_df, self.dimensions, [*keys, "circuit_id", *CATEGORICAL_FEATURES]
        )
        df = enriched_df.select(
            *keys, *RESULT_NUMERIC_COLUMNS, "winner", *CATEGORICAL_FEATURES
        )
        return (
            create_checkpointed_writer(df, self.folder, trigger_interval)
            .format("parquet")
            .start(f"{self.folder}/table")
        )

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        return self.spark.read.parquet(f"{self.folder}/table")


class DriverForm(VersionedStreamTable):
    """Each driver's rolling form features for the next race.

    Only the latest five results in race order are retained per driver. A late-arriving row either
    enters that window or, if it is too old, only increments the result count.
    """

    key = ["driver_id"]
    _KEPT = ("race_id", "result_id", "finish_position", "points")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return clean_results(stream_df).select(*self.key, *self._KEPT)

    def initial(self, empty_batch_df: DataFrame) -> DataFrame:
        return self._summarise(empty_batch_df, self._counts(empty_batch_df))

    def changes(self, batch_df: DataFrame) -> DataFrame:
        counts_df = self._counts(batch_df)
        existing_df = self.table.read_around(batch_df).join(
            counts_df, self.key, "left_semi"
        )
        return self._summarise(
            batch_df.unionByName(existing_df.select(*self.key, inline("latest"))),
            counts_df.unionByName(existing_df.select(*counts_df.columns)),
        )

    def read(self) -> DataFrame:
        return self.table.read().select(
            *self.key, "result_count", "last_race_id", *FORM_FEATURES
        )

    def _counts(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*self.key).agg(count("*").alias("result_count"))

    def _summarise(self, results_df: DataFrame, counts_df: DataFrame) -> DataFrame:
        rolling_means = {
            name: avg(when(col("age") <= window_size, value))
            for name, (value, window_size) in form_measures().items()
        }
        totals_df = counts_df.groupBy(*self.key).agg(
            F.sum("result_count").alias("result_count")
        )
        latest_first = [desc("race_id"), desc("result_id")]
        return (
            leaderboard(results_df, self.key, latest_first, LONG_WINDOW, "age")
            .groupBy(*self.key)
            .agg(
                collect_list(struct(*self._KEPT)).alias("latest"),
                F.max("race_id").alias("last_race_id"),
                *alias_columns(rolling_means),
            )
            .join(totals_df, self.key)
        )


class TeamRecords(VersionedStreamTable):
    """Each team's all-time record, aggregated in Spark's state store with fixed-size state per team."""

    key = [TEAM_KEY]
    output_mode = "update"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        grouped_by_team = clean_results(stream_df).groupBy(TEAM_KEY)
        return grouped_by_team.agg(
            count("*").alias("result_count"), aggregate_record().alias("record")
        )

    def changes(self, batch_df: DataFrame) -> DataFrame:
        features_df = batch_df.withColumns(derive_team_features(col("record"))).drop(
            "record"
        )
        return fill_cold_start(features_df, position=lit(None))


class YearlyMetrics(VersionedStreamTable):
    """Classification metrics by season, from streamed ``race_id``, ``probability`` and ``winner``."""

    key = ["race_year"]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        races: DataFrame,
        threshold: float = DEFAULT_THRESHOLD,
        **storage_options,
    ):
        super().__init__(spark, folder, **storage_options)
        self.years = races.select("race_id", "race_year").dropna()
        self.threshold = threshold

    def changes(self, batch_df: DataFrame) -> DataFrame:
        race_counts_df = count_outcomes(batch_df, ["race_id"], self.threshold)
        new_counts_df = race_counts_df.join(self.years, "race_id").select(
            *self.key, *OUTCOMES
        )
        # The table has only one row per year, so re-aggregate it in full.
        grouped_by_year = new_counts_df.unionByName(
            self.table.read(like=new_counts_df)
        ).groupBy(*self.key)
        return grouped_by_year.agg(
            *(F.sum(outcome).alias(outcome) for outcome in OUTCOMES)
        )

    def read(self) -> DataFrame:
        metrics_df = with_metrics(self.table.read())
        return metrics_df.select(*self.key, *OUTCOMES, "precision", "recall", "f_score")
