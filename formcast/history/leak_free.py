"""Point-in-time history features, computed only from strictly earlier race dates.

The training table orders by ``race_id``, which only approximates time, and leaks a team-mate's
result from the same race. These features use no data from the day of the race or later.

Team results are first aggregated to one row per day, and very long driver histories are trimmed to
a few rows per day. Window sizes are therefore bounded by the number of dates, however many rows a
driver or team has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    last,
    lead,
    lit,
    struct,
    unix_date,
    when,
    year,
)

from formcast.history.driver_form import LONG_WINDOW, SHORT_WINDOW, form_measures
from formcast.history.results import clean_results
from formcast.history.team_record import (
    TEAM_KEY,
    TEAM_FEATURES,
    derive_team_features,
    compute_prior_records,
)
from formcast.operators.columns import coerce_numeric, alias_columns
from formcast.operators.joins import lookup_join
from formcast.operators.ordered import OrderedGroups
from formcast.operators.ranking import leaderboard
from formcast.sources.schemas import ARCHIVE_SCHEMAS
from formcast.sources.tables import Tables

_FORM_FEATURES = ("points_moving_avg", "win_rate_5", "avg_position_5")
_DRIVER_FEATURES = (*_FORM_FEATURES, "qual_position_avg", "points_championship")
_DRIVER_DAY_KEYS = ["driver_id", "race_date"]
_NUMERIC_COLUMNS = {
    "race_results": ["finish_position", "points"],
    "qualifying": ["qual_position"],
    "driver_standings": ["points"],
}


def leak_free_features(tables: Tables) -> DataFrame:
    """Return one row per result of a dated race, with features as of the previous day."""
    race_dates = tables["races"].select("race_id", "race_date").dropna()
    results = clean_results(tables["race_results"]).join(race_dates, "race_id")
    team_features = compute_prior_records(results, "race_date").select(
        TEAM_KEY, "race_date", *alias_columns(derive_team_features(col("record")))
    )
    driver_features = _driver_state_by_day(
        _with_race_dates(_union_driver_events(tables), race_dates)
    )
    df = lookup_join(
        lookup_join(results, driver_features, _DRIVER_DAY_KEYS),
        team_features,
        [TEAM_KEY, "race_date"],
    )
    return df.select("result_id", "race_date", *_DRIVER_FEATURES, *TEAM_FEATURES)


def _union_driver_events(tables: Tables) -> DataFrame:
    """Union results, qualifying and standings so that they share the same shuffles."""

    def select_events(source: str) -> DataFrame:
        row_id = col(ARCHIVE_SCHEMAS[source].row_id).alias("row_id")
        numeric_columns = _NUMERIC_COLUMNS[source]
        df = tables[source].select("race_id", "driver_id", row_id, *numeric_columns)
        return coerce_numeric(df, numeric_columns).withColumn("source", lit(source))

    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        map(select_events, _NUMERIC_COLUMNS),
    )


def _with_race_dates(events: DataFrame, race_dates: DataFrame) -> DataFrame:
    """Join race dates onto the events and trim very long driver histories.

    Those histories keep only the last ``LONG_WINDOW`` rows per day and source, since no window
    frame looks further back.
    """
    driver_groups = OrderedGroups.of(events, ["driver_id"], ["source", "row_id"])
    if not driver_groups.cuts:
        return events.join(race_dates, "race_id")
    short_histories = driver_groups.uncut_rows().join(race_dates, "race_id")
    long_histories = driver_groups.cut_rows().join(race_dates, "race_id")
    latest_first = [desc("race_id"), desc("row_id")]
    trimmed_histories = leaderboard(
        long_histories,
        [*_DRIVER_DAY_KEYS, "source"],
        latest_first,
        LONG_WINDOW,
        "from_end",
    )
    return short_histories.union(trimmed_histories.select(*short_histories.columns))


def _driver_state_by_day(events: DataFrame) -> DataFrame:
    """Return one row per driver and day with a result, with features from earlier days only."""
    event_window = Window.partitionBy("driver_id", "source").orderBy(
        "race_date", "race_id", "row_id"
    )
    measures = {
        **form_measures(),
        "qual_position_avg": (col("qual_position"), SHORT_WINDOW),
    }
    rolling_means = {
        name: avg(value).over(event_window.rowsBetween(1 - window_size, 0))
        for name, (value, window_size) in measures.items()
        if name in _DRIVER_FEATURES
    }
    state = struct(
        *alias_columns(rolling_means), "points", year("race_date").alias("year")
    )
    is_last_of_day = ~lead("race_date").over(event_window).eqNullSafe(col("race_date"))
    # Repartition by driver so that both windows reuse a single shuffle.
    end_of_day_states = (
        events.repartition("driver_id")
        .withColumns({"state": state, "ends_day": is_last_of_day})
        .filter("ends_day")
    )

    prior_days_window = (
        Window.partitionBy("driver_id")
        .orderBy("day_number")
        .rangeBetween(Window.unboundedPreceding, -1)
    )

    def get_prior_state(source: str) -> Column:
        source_state = when(col("source") == source, col("state"))
        return last(source_state, ignorenulls=True).over(prior_days_window)

    is_same_year = col("driver_standings.year") == year("race_date")
    return (
        end_of_day_states.withColumn("day_number", unix_date("race_date"))
        .withColumns({source: get_prior_state(source) for source in _NUMERIC_COLUMNS})
        .filter(col("source") == "race_results")
        .select(
            *_DRIVER_DAY_KEYS,
            *(f"race_results.{name}" for name in _FORM_FEATURES),
            "qualifying.qual_position_avg",
            when(is_same_year, col("driver_standings.points")).alias(
                "points_championship"
            ),
        )
    )
