"""DuckDB reference SQL for this package's model-free queries, used for expected results in tests."""

from formcast.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from formcast.history.sql import ARCHIVE_STEPS
from formcast.learning.sql import prepared
from formcast.season.sql import SEASON_STEPS

_STEPS = f"""{ARCHIVE_STEPS}, {SEASON_STEPS},
fitted AS MATERIALIZED (FROM features WHERE race_year BETWEEN 1950 AND 2019),
served AS MATERIALIZED (FROM serving)
"""


def _numeric_drift_sql(name: str) -> str:
    return f"""
SELECT '{name}' AS feature_name, (SELECT avg({name}) FROM fitted) AS train_mean,
       avg({name}) AS serving_mean,
       avg(({name} NOT BETWEEN (SELECT min({name}) FROM fitted)
                           AND (SELECT max({name}) FROM fitted))::INT) AS outside_share
FROM served"""


def _category_drift_sql(name: str) -> str:
    category = f"coalesce({name}, 'Unknown')"
    return f"""
SELECT '{name}', NULL, NULL, avg(({category} NOT IN (SELECT {category} FROM fitted))::INT)
FROM served WHERE EXISTS (FROM fitted)"""


SERVING_MATRIX = (
    f"WITH {_STEPS} SELECT calendar_id, roster_id, {prepared()} FROM served r"
)

TRAIN_SERVE_SKEW = f"WITH {_STEPS}" + " UNION ALL ".join(
    [
        *map(_numeric_drift_sql, NUMERIC_FEATURES),
        *map(_category_drift_sql, CATEGORICAL_FEATURES),
    ]
)
