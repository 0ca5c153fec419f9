"""Build the training table, with one labelled row per archived result."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct

from formcast.features import ALL_FEATURES, CATEGORICAL_FEATURES, select_features
from formcast.history.driver_form import (
    ENTRY_KEYS,
    merge_auxiliary_parts,
    build_auxiliary_parts,
    build_auxiliary_features,
    with_circuit_wins,
    with_rolling_form,
)
from formcast.history.results import (
    clean_results,
    select_dimension,
    label_winner,
    join_dimensions,
)
from formcast.history.team_record import (
    TEAM_KEY,
    TEAM_ORDER,
    fill_cold_start,
    last_place,
    with_team_record,
)
from formcast.operators.joins import in_place_joins_enabled, lookup_join
from formcast.operators.ordered import SLICE_COLUMN, OrderedGroups
from formcast.session import run_concurrently
from formcast.sources.tables import Tables

KEYS = ("result_id", "race_id", "driver_id", "race_year")


def training_features(
    tables: Tables, wanted: Sequence[str] = ALL_FEATURES, keys: Sequence[str] = KEYS
) -> DataFrame:
    """Return the ``keys``, the ``winner`` label and the requested features for every result.

    History features use all years, so filter the output by year rather than the input. The
    qualifying and standings tables are optional; if missing, their features are null. Unknown
    feature names are logged and skipped.
    """
    results = clean_results(tables["race_results"])
    located = join_dimensions(results, tables, ["league_id", "race_year", "circuit_id"])
    rows = with_all_features(results, located, tables, wanted)
    rows = fill_cold_start(rows, last_place(results))
    return rows.select(*keys, "winner", *select_features(rows, wanted))


def with_row_level_features(
    located: DataFrame, tables: Tables, wanted: Collection[str] = ALL_FEATURES
) -> DataFrame:
    """Add the label and the features that do not depend on other results."""
    rows = lookup_join(
        located, build_auxiliary_features(located.sparkSession, tables), ENTRY_KEYS
    )
    return _with_outcome(join_dimensions(rows, tables, wanted))


def with_all_features(
    results: DataFrame,
    located: DataFrame,
    tables: Tables,
    wanted: Collection[str] = ALL_FEATURES,
) -> DataFrame:
    """Like ``with_row_level_features``, but also add the driver and team history features.

    ``located`` is ``results`` with at least ``circuit_id`` joined on. State carried between slices
    of long histories is computed from ``results`` to avoid repeating that join. Rows are shuffled
    once by team and once by driver, and tables with those keys are joined on the same partitioning.
    """
    groupings = [([TEAM_KEY], TEAM_ORDER), (["driver_id"], ["race_id", "result_id"])]
    (teams, drivers), auxiliary_dfs = run_concurrently(
        results.sparkSession,
        lambda: OrderedGroups.several(results, groupings),
        lambda: build_auxiliary_parts(results.sparkSession, tables),
    )

    def join_group_dimension(
        table_name: str, groups: OrderedGroups, rows: DataFrame
    ) -> DataFrame:
        dimension_df = select_dimension(tables, table_name, wanted)
        return (
            rows if dimension_df is None else groups.with_group_rows(rows, dimension_df)
        )

    rows = with_team_record(teams, join_group_dimension("constructors", teams, located))
    rows = _with_driver_history(
        rows, drivers, drivers.refined(located, "circuit_id"), auxiliary_dfs
    )
    rows = join_group_dimension("drivers", drivers, rows).drop(SLICE_COLUMN)
    rows = join_dimensions(rows, tables, set(wanted) - set(rows.columns))
    return _with_outcome(rows).withColumns(
        {
            name: col(name).cast("double")
            for name in ("circuit_wins", "constructor_wins")
        }
    )


def _with_driver_history(
    rows: DataFrame,
    drivers: OrderedGroups,
    driver_circuits: OrderedGroups,
    auxiliary_dfs: Sequence[DataFrame],
) -> DataFrame:
    """Add the driver's rolling form, circuit wins, and the features of both ``auxiliary_dfs``."""
    if drivers.cuts or not in_place_joins_enabled(rows.sparkSession):
        rows = with_circuit_wins(driver_circuits, with_rolling_form(drivers, rows))
        return drivers.lookup_within(
            rows, merge_auxiliary_parts(*auxiliary_dfs), ENTRY_KEYS
        )
    # Each of the three tables is sorted by driver and race after its last window, which suits a
    # sort-merge join.
    rows = with_rolling_form(
        drivers, with_circuit_wins(driver_circuits, rows.repartition("driver_id"))
    )
    for auxiliary_df in auxiliary_dfs:
        rows = rows.join(auxiliary_df.hint("merge"), ["driver_id", "race_id"], "left")
    return rows


def _with_outcome(rows: DataFrame) -> DataFrame:
    gap = col("grid") - col("finish_position")
    return label_winner(rows).withColumn("grid_to_position_gap", gap)


def feature_coverage(features: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """Return one row per requested feature with its presence, order, kind and non-null count."""
    present_features = [name for name in wanted if name in features.columns]

    def build_coverage_struct(name: str):
        is_present = name in present_features
        kind = "categorical" if name in CATEGORICAL_FEATURES else "numeric"
        return struct(
            lit(name).alias("feature_name"),
            lit(is_present).alias("kept"),
            lit(present_features.index(name) + 1 if is_present else None)
            .cast("int")
            .alias("feature_order"),
            lit(kind if is_present else None).cast("string").alias("feature_kind"),
            (count(name) if is_present else lit(None).cast("bigint")).alias(
                "filled_count"
            ),
        )

    return features.agg(
        array(*map(build_coverage_struct, wanted)).alias("lines")
    ).select(inline("lines"))
