"""DuckDB reference SQL for the deterministic training queries, used by tests to verify results."""

from collections.abc import Sequence

from formcast.features import ALL_FEATURES, CATEGORICAL_FEATURES, NUMERIC_FEATURES
from formcast.history.sql import ARCHIVE_STEPS


def _fill_value_sql(name: str) -> str:
    return f"(SELECT coalesce(avg({name}), 0) FROM fitted)"


def _scale_value_sql(name: str) -> str:
    stddev_sql = f"stddev_pop(coalesce({name}, {_fill_value_sql(name)}))"
    return f"(SELECT if(min({name}) < max({name}), {stddev_sql}, 1) FROM fitted)"


def prepared(features: Sequence[str] = ALL_FEATURES) -> str:
    """Build a select list that preprocesses row ``r`` using statistics from the ``fitted`` CTE."""

    def build_feature_sql(name: str) -> str:
        if name not in CATEGORICAL_FEATURES:
            return f"coalesce((r.{name} - {_fill_value_sql(name)}) / {_scale_value_sql(name)}, 0)"
        categories_sql = f"(SELECT list_sort(list(DISTINCT coalesce({name}, 'Unknown'))) FROM fitted)"
        return f"coalesce(list_position({categories_sql}, coalesce(r.{name}, 'Unknown')) - 1, -1)::DOUBLE"

    return ",\n".join(f"{build_feature_sql(name)} AS {name}" for name in features)


SPLIT_SUMMARY = f"""
WITH {ARCHIVE_STEPS}
SELECT scheme, split_name, count(result_id) AS row_count,
       count(*) FILTER (winner = 1) AS winner_count, count(DISTINCT race_id) AS race_count,
       count(DISTINCT driver_id) AS driver_count, avg(winner) AS winner_share
FROM (VALUES ('default', 'train', 1950, 2022), ('default', 'val', 2023, 2023),
             ('default', 'test', 2024, 2024), ('benchmark', 'train', 1950, 2019),
             ('benchmark', 'val', 2020, 2020), ('benchmark', 'test', 2021, 2024),
             ('five_year', 'train', 1950, 2019), ('five_year', 'val', 2020, 2020),
             ('five_year', 'test', 2020, 2024)) splits(scheme, split_name, first_year, last_year)
LEFT JOIN enriched ON race_year BETWEEN first_year AND last_year
GROUP BY scheme, split_name
"""

CLASS_WEIGHTS = f"""
WITH {ARCHIVE_STEPS}
SELECT result_id, winner,
       count(*) OVER () / (2 * count(*) OVER (PARTITION BY winner)) AS balanced_weight,
       if(winner = 1, 19, 1)::DOUBLE AS boosting_weight
FROM enriched WHERE race_year BETWEEN 1950 AND 2019
"""

FIT_NUMERIC_SCALING = f"""
WITH {ARCHIVE_STEPS}, fitted AS MATERIALIZED (FROM features WHERE race_year BETWEEN 1950 AND 2019)
""" + "UNION ALL ".join(
    f"""SELECT '{name}' AS feature_name, count(*) AS train_rows,
       count(*) - count({name}) AS null_count, {_fill_value_sql(name)} AS fill_value,
       {_scale_value_sql(name)} AS scale_value FROM fitted
""" for name in NUMERIC_FEATURES
)

FIT_CATEGORY_CODES = f"""
WITH {ARCHIVE_STEPS},
counts AS (
    SELECT feature_name, coalesce(spelling, 'Unknown') AS category,
           count(*) FILTER (race_year <= 2019) AS train_rows,
           count(*) FILTER (race_year > 2019) AS later_rows
    FROM enriched UNPIVOT INCLUDE NULLS (spelling FOR feature_name IN ({", ".join(CATEGORICAL_FEATURES)}))
    WHERE race_year BETWEEN 1950 AND 2024 GROUP BY ALL
)
SELECT feature_name, category,
       if(train_rows = 0, -1,
          row_number() OVER (PARTITION BY feature_name, train_rows = 0 ORDER BY category) - 1)::INT
           AS code,
       train_rows, later_rows
FROM counts
"""

PREPARE_TRAINING_SETS = f"""
WITH {ARCHIVE_STEPS},
divided AS MATERIALIZED (
    SELECT *, CASE race_year WHEN 2023 THEN 'val' WHEN 2024 THEN 'test' ELSE 'train' END
                  AS split_name
    FROM features WHERE race_year BETWEEN 1950 AND 2024
),
fitted AS MATERIALIZED (
    FROM divided WHERE split_name = 'train' OR 'train' NOT IN (SELECT split_name FROM divided)
)
SELECT result_id, split_name, winner, {prepared()} FROM divided r
"""

FIT_WITHOUT_TRAINING_ROWS = f"""
WITH {ARCHIVE_STEPS},
divided AS MATERIALIZED (
    FROM (VALUES ('train', 1900, 1949), ('val', 2020, 2020), ('test', 2020, 2024))
        splits(split_name, first_year, last_year)
    JOIN enriched ON race_year BETWEEN first_year AND last_year
),
fitted AS MATERIALIZED (
    FROM divided WHERE split_name = 'train' OR 'train' NOT IN (SELECT split_name FROM divided)
)
SELECT split_name, result_id, grid AS grid_scaled, nationality::INT AS nationality_code
FROM (SELECT split_name, result_id, {prepared(["grid", "nationality"])} FROM divided r)
"""
