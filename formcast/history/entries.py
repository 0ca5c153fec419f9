"""Features for upcoming races, computed from each driver's and team's archived history.

Each entry gets the features it would have in the training table if it were the only row appended
to the archive. Histories are first aggregated to one row per driver, team, or driver and circuit,
so a long history does not cause task skew. Drivers and teams that are not on the entry list are
filtered out before their rows are sorted or shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, desc, lit, when

from formcast.features import CATEGORICAL_FEATURES
from formcast.history.driver_form import ENTRY_KEYS, SHORT_WINDOW, form_measures
from formcast.history.results import clean_results, join_dimensions
from formcast.history.snapshots import DRIVER, VISIT, wins_by_circuit
from formcast.history.team_record import (
    TEAM_KEY,
    derive_team_features,
    fill_cold_start,
    last_place,
    aggregate_record,
)
from formcast.operators.columns import coerce_numeric
from formcast.operators.joins import lookup_join, prefilter_by_bitmap
from formcast.operators.ranking import leaderboard
from formcast.sources.schemas import SCHEMAS
from formcast.sources.tables import Tables, table_or_empty, add_missing_columns

ENTRY_LIST = ("race_id", "circuit_id", "driver_id", TEAM_KEY, "grid")


def entry_features(entries: DataFrame, tables: Tables) -> DataFrame:
    """Return the ``ENTRY_LIST`` columns of each entry with all pre-race features added.

    Entries are computed independently of each other. Drivers, teams and circuits without history
    get the same nulls and cold-start defaults as in the training table.
    """
    results = clean_results(tables["race_results"])
    measures_by_table = {
        "race_results": form_measures(),
        "qualifying": {"qual_position_avg": (col("qual_position"), SHORT_WINDOW)},
        "driver_standings": {
            "points_championship": (col("points"), 1),
            "position_championship": (col("standing_position"), 1),
        },
    }
    id_columns = (
        col(name).try_cast("bigint").alias(name)
        for name in ENTRY_LIST
        if name != "grid"
    )
    df = clean_entries = coerce_numeric(entries.select(*id_columns, "grid"), ["grid"])
    for table_name, measures in measures_by_table.items():
        table = table_or_empty(entries.sparkSession, tables, table_name)
        driver_history = prefilter_by_bitmap(table, clean_entries, [DRIVER])
        df = lookup_join(
            df, _average_latest_rows(driver_history, table_name, measures), [DRIVER]
        )

    df = lookup_join(
        df, wins_by_circuit(join_dimensions(results, tables, ["circuit_id"])), VISIT
    )
    team_results = prefilter_by_bitmap(results, clean_entries, [TEAM_KEY])
    df = lookup_join(
        df,
        team_results.groupBy(TEAM_KEY).agg(aggregate_record().alias("record")),
        [TEAM_KEY],
    )
    wins = when(col("circuit_id").isNotNull(), coalesce("wins", lit(0)))
    feature_exprs = {"circuit_wins": wins, **derive_team_features(col("record"))}
    df = df.withColumns(
        {name: expr.cast("double") for name, expr in feature_exprs.items()}
    )
    filled_df = fill_cold_start(df.drop("wins", "record"), last_place(results))
    return join_dimensions(filled_df, tables, CATEGORICAL_FEATURES)


def _average_latest_rows(
    table: DataFrame, table_name: str, measures: Mapping[str, tuple[Column, int]]
) -> DataFrame:
    """Average each measure over each driver's latest N rows, where N is its window size."""
    schema = SCHEMAS[table_name]
    df = add_missing_columns(table, table_name, schema.numeric_text)
    df = df.select(schema.row_id, *ENTRY_KEYS, *schema.numeric_text)
    max_window_size = max(window_size for _, window_size in measures.values())
    latest_df = leaderboard(
        df, [DRIVER], [desc("race_id"), desc(schema.row_id)], max_window_size, "age"
    )
    means = (
        avg(when(col("age") <= window_size, value)).alias(feature)
        for feature, (value, window_size) in measures.items()
    )
    return coerce_numeric(latest_df, schema.numeric_text).groupBy(DRIVER).agg(*means)
