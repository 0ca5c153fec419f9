"""Impute, scale and encode features using statistics from the training set only.

MLlib's built-in stages are unsuitable here: its scaler uses the sample standard deviation, its
imputer fails on all-null columns, and its indexer holds every category in memory and assigns
unseen categories the highest code instead of -1.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    isnull,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from formcast.features import (
    CATEGORICAL_FEATURES,
    UNKNOWN,
    get_categorical_features,
    get_numeric_features,
)
from formcast.operators.ranking import with_row_number
from formcast.session import run_concurrently
from formcast.sources.scratch import materialize
from formcast.sources.tables import create_local_table

UNSEEN_CODE = -1
_CODE_COLUMNS = ("feature_name", "category", "code")
# Maximum codes per group to inline as maps alongside the scales, avoiding a join per feature.
_MOST_INLINE_CODES = 512


class Scale(NamedTuple):
    """Parameters for standardizing a numeric feature as ``(value - fill_value) / scale_value``."""

    fill_value: float
    scale_value: float


def feature_statistics(
    rows: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute statistics per numeric feature and per ``category``, scanning each feature once.

    The fill value is the mean. The scale is the population standard deviation after imputation,
    or null for a constant feature. Null categorical values are counted as ``'Unknown'``.
    """
    features_by_stats_fn = {
        _numeric_statistics: get_numeric_features(features),
        _categorical_statistics: get_categorical_features(features),
    }
    stats_dfs = [
        stats_fn(rows, names, by)
        for stats_fn, names in features_by_stats_fn.items()
        if names
    ]
    return reduce(DataFrame.union, stats_dfs)


def _numeric_statistics(
    rows: DataFrame, numeric: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Aggregate all numeric columns in one pass, then unpivot only the per-group aggregates."""

    def build_stats_sql(name: str) -> str:
        value = f"double({name})"
        # Compare min and max so that rounding errors cannot give a constant feature a variance.
        non_null_count = f"count({value})"
        is_non_constant = f"min({value}) < max({value})"
        return f"""named_struct(
            'feature_name', '{name}',
            'category', string(null),
            'train_rows', count(*),
            'null_count', count(*) - {non_null_count},
            'value_sum', sum({value}),
            'fill_value', if({is_non_constant}, try_divide(sum({value}), {non_null_count}), min({value})),
            'scale_value', if({is_non_constant}, sqrt(var_pop({value}) * {non_null_count} / count(*)), null))"""

    agg_df = rows.groupBy(*by).agg(
        expr(f"array({', '.join(map(build_stats_sql, numeric))}) AS figures")
    )
    return agg_df.select(*by, inline("figures")).filter(col("train_rows") > 0)


def _categorical_statistics(
    rows: DataFrame, categorical: Sequence[str], by: Sequence[str]
) -> DataFrame:
    stack_args = ", ".join(
        f"'{name}', coalesce({name}, '{UNKNOWN}')" for name in categorical
    )
    unpivoted_df = rows.selectExpr(
        *by, f"stack({len(categorical)}, {stack_args}) (feature_name, category)"
    )
    counts = unpivoted_df.groupBy(*unpivoted_df.columns).agg(
        count("*").alias("train_rows")
    )
    null_cols = (f"double(null) AS {name}" for name in ("value_sum", *Scale._fields))
    return counts.selectExpr("*", "0L AS null_count", *null_cols)


def fit_scaling(rows: DataFrame, numeric: Sequence[str]) -> DataFrame:
    """Return each feature's ``fill_value`` (default 0) and ``scale_value`` (default 1)."""
    return _derive_scales(feature_statistics(rows, numeric), numeric, by=[])


def fit_codes(
    rows: DataFrame, categorical: Sequence[str], in_train: Column
) -> DataFrame:
    """Return one row per feature and category with its ``code``, the index in code-point order.

    ``in_train`` selects the training rows. The remaining rows are counted in ``later_rows``, and
    categories that appear only in those rows get ``UNSEEN_CODE``.
    """

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("train_rows")).otherwise(0))

    counts = (
        feature_statistics(
            rows.withColumn("in_train", in_train), categorical, ["in_train"]
        )
        .groupBy("feature_name", "category")
        .agg(
            count_rows_where(col("in_train")).alias("train_rows"),
            count_rows_where(~col("in_train")).alias("later_rows"),
        )
    )
    return _derive_codes(counts, by=[]).select(
        "feature_name", "category", "code", *counts.columns[2:]
    )


@dataclass(frozen=True)
class Preprocessing:
    """Fitted scales and category codes. Codes stay in a DataFrame as cardinality is unbounded."""

    scales: Mapping[str, Scale]
    categorical: Sequence[str]
    codes: DataFrame

    @classmethod
    def fit(cls, rows: DataFrame, features: Sequence[str]) -> Preprocessing:
        """Fit scales and category codes on the given rows."""
        return cls.from_statistics(
            materialize(feature_statistics(rows, features)), features
        )

    @classmethod
    def from_statistics(
        cls,
        statistics: DataFrame,
        features: Sequence[str],
        row_count: int | None = None,
    ) -> Preprocessing:
        """Fit from materialized ``feature_statistics``. ``row_count`` may allow a simpler plan."""
        numeric = get_numeric_features(features)
        scale_rows, codes = run_concurrently(
            statistics.sparkSession,
            _derive_scales(statistics, numeric, by=[]).collect,
            lambda: materialize(
                _derive_codes(statistics, [], row_count).select(*_CODE_COLUMNS)
            ),
        )
        scales = {
            row.feature_name: Scale(row.fill_value, row.scale_value)
            for row in scale_rows
        }
        return cls(
            {name: scales[name] for name in numeric},
            get_categorical_features(features),
            codes,
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> Preprocessing:
        """Deserialize from the output of ``as_table``."""
        feature_rows = sorted(
            table.dropna(subset="position").collect(), key=lambda row: row.position
        )
        numeric_rows = [row for row in feature_rows if row.scale_value is not None]
        scales = {
            row.feature_name: Scale(row.fill_value, row.scale_value)
            for row in numeric_rows
        }
        categorical = [
            row.feature_name for row in feature_rows if row.scale_value is None
        ]
        return cls(
            scales, categorical, table.dropna(subset="code").select(*_CODE_COLUMNS)
        )

    def as_table(self) -> DataFrame:
        """Serialize to one row per feature (``position``, any scale) and one per category code."""
        schema = (
            "feature_name string, position int, fill_value double, scale_value double"
        )
        feature_rows = [
            (x, position, *self.scales.get(x, ()))
            for position, x in enumerate(self.features, 1)
        ]
        features_df = create_local_table(self.codes.sparkSession, schema, feature_rows)
        return features_df.unionByName(self.codes, allowMissingColumns=True)

    @property
    def features(self) -> list[str]:
        """Feature names in vector order: numeric first, then categorical."""
        return [*self.scales, *self.categorical]

    def apply(self, rows: DataFrame) -> DataFrame:
        """Replace each feature column with its preprocessed value, a non-null double."""
        joined_df, feature_exprs = self._prepare(rows)
        return joined_df.withColumns(feature_exprs).select(*rows.columns)

    def with_vector(self, rows: DataFrame) -> DataFrame:
        """Add the preprocessed values as a ``features`` array, leaving input columns unchanged."""
        joined_df, feature_exprs = self._prepare(rows)
        return joined_df.select(
            *rows.columns, array(*feature_exprs.values()).alias("features")
        )

    def _prepare(self, rows: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
        joined_df, code_exprs = _join_codes(rows, self.codes, self.categorical, by=[])
        return (
            joined_df,
            {name: _standardize(name, *scale) for name, scale in self.scales.items()}
            | code_exprs,
        )


@dataclass(frozen=True)
class GroupedPreprocessing:
    """Preprocessing fitted separately per group, with all statistics kept in DataFrames."""

    by: list[str]
    numeric: list[str]
    categorical: list[str]
    scales: DataFrame
    codes: DataFrame
    has_few_codes: bool = False

    @classmethod
    def fit(
        cls, rows: DataFrame, features: Sequence[str], by: list[str]
    ) -> GroupedPreprocessing:
        """Fit scales and category codes independently for each group."""
        numeric = get_numeric_features(features)
        categorical = get_categorical_features(features)
        scale_entry = struct("feature_name", struct(*Scale._fields))
        statistics = materialize(feature_statistics(rows, features, by))
        scales = (
            _derive_scales(statistics, numeric, by)
            .groupBy(*by)
            .agg(map_from_entries(collect_list(scale_entry)).alias("scales"))
        )
        codes = materialize(_derive_codes(statistics, by).select(*by, *_CODE_COLUMNS))
        high_cardinality_groups = (
            codes.groupBy(*by).count().filter(col("count") > _MOST_INLINE_CODES)
        )
        return cls(
            by,
            numeric,
            categorical,
            materialize(scales),
            codes,
            high_cardinality_groups.isEmpty(),
        )

    def with_vector(self, rows: DataFrame) -> DataFrame:
        """Add the ``features`` array column, dropping rows from groups that were not fitted."""
        scaled_cols = [
            _standardize(name, *(col("scales")[name][field] for field in Scale._fields))
            for name in self.numeric
        ]
        if self.has_few_codes and self.categorical:
            code_maps, code_exprs = _build_code_maps(
                self.codes, self.categorical, self.by
            )
            input_df = rows
            group_params = self.scales.join(code_maps, self.by, "left")
        else:
            input_df, code_exprs = _join_codes(
                rows, self.codes, self.categorical, self.by
            )
            group_params = self.scales
        # Join the scales last because they are much larger than the rows they are joined to.
        vector = array(*scaled_cols, *code_exprs.values()).alias("features")
        return input_df.join(group_params, self.by).select(*rows.columns, vector)


def _derive_scales(
    statistics: DataFrame, numeric: Sequence[str], by: Sequence[str]
) -> DataFrame:
    feature_rows = [(name,) for name in numeric]
    defaults = {"train_rows": 0, "null_count": 0, "fill_value": 0.0, "scale_value": 1.0}
    return (
        create_local_table(statistics.sparkSession, "feature_name string", feature_rows)
        .join(
            statistics.filter(isnull("category")),
            "feature_name",
            "inner" if by else "left",
        )
        .fillna(defaults)
        .select(*by, "feature_name", *defaults)
    )


def _derive_codes(
    statistics: DataFrame, by: Sequence[str], max_rows: int | None = None
) -> DataFrame:
    is_unseen = col("train_rows") == 0
    categories = statistics.dropna(subset=["category"])
    ranked_df = with_row_number(
        categories, [*by, "feature_name"], [is_unseen, "category"], "code", max_rows
    )
    return ranked_df.withColumn(
        "code", when(is_unseen, UNSEEN_CODE).otherwise(col("code") - 1)
    )


def _category_or_unknown(name: str) -> Column:
    return coalesce(col(name), lit(UNKNOWN))


def _standardize(name: str, mean: float | Column, stddev: float | Column) -> Column:
    return coalesce((col(name) - mean) / stddev, lit(0.0))


def _build_code_maps(
    codes: DataFrame, categorical: Sequence[str], by: list[str]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return one row of category-to-code maps per group, and a lookup expression per feature."""
    map_aggs, code_exprs = [], {}
    for name in categorical:
        entry = when(col("feature_name") == name, struct("category", "code"))
        map_aggs.append(map_from_entries(collect_list(entry)).alias(f"_codes_{name}"))
        code = try_element_at(f"_codes_{name}", _category_or_unknown(name))
        code_exprs[name] = coalesce(code, lit(UNSEEN_CODE)).cast("double")
    return codes.groupBy(*by).agg(*map_aggs), code_exprs


def _join_codes(
    rows: DataFrame, codes: DataFrame, categorical: Sequence[str], by: list[str]
) -> tuple[DataFrame, dict[str, Column]]:
    """Left-join the category codes and return the result with a code expression per feature."""
    # Wrap the join keys in a struct so that a constant category still produces an equi-join.
    rows = rows.withColumn(
        "_categories", struct(*(_category_or_unknown(x).alias(x) for x in categorical))
    )
    code_exprs = {}
    for name in categorical:
        feature_codes = codes.filter(col("feature_name") == name).select(
            struct(*by, "category", "code").alias(f"_coded_{name}")
        )
        code_struct = col(f"_coded_{name}")
        group_conditions = [col(key) == code_struct[key] for key in by]
        join_conditions = [
            *group_conditions,
            col("_categories")[name] == code_struct["category"],
        ]
        rows = rows.join(feature_codes, join_conditions, "left")
        code_exprs[name] = coalesce(code_struct["code"], lit(UNSEEN_CODE)).cast(
            "double"
        )
    return rows, code_exprs
