"""Model feature names, their order, and default values for missing features."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from formcast.operators.columns import add_missing_columns

log = logging.getLogger(__name__)

# Feature columns, in the order the model expects.
NUMERIC_FEATURES = (
    "grid",
    "qual_position_avg",
    "points_moving_avg",
    "circuit_wins",
    "win_rate_5",
    "podium_rate_5",
    "avg_position_5",
    "grid_to_position_gap",
    "points_championship",
    "position_championship",
    "constructor_points_mean",
    "constructor_points_std",
    "constructor_position_mean",
    "constructor_wins",
)
CATEGORICAL_FEATURES = ("nationality", "nationality_constructor", "country")
ALL_FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES

# The gap is only known after the race and, combined with the grid position, leaks the label.
PRE_RACE_FEATURES = tuple(
    name for name in ALL_FEATURES if name != "grid_to_position_gap"
)

UNKNOWN = "Unknown"


def get_numeric_features(features: Sequence[str]) -> list[str]:
    """Return the numeric features, meaning any not in ``CATEGORICAL_FEATURES``."""
    return [name for name in features if name not in CATEGORICAL_FEATURES]


def get_categorical_features(features: Sequence[str]) -> list[str]:
    """Return the categorical features."""
    return [name for name in features if name in CATEGORICAL_FEATURES]


def select_features(df: DataFrame, features: Sequence[str]) -> list[str]:
    """Return the features present in ``df``, in the requested order, and log each missing one."""
    available_cols = set(df.columns)
    for name in features:
        if name not in available_cols:
            log.warning("Feature %s is absent and is left out.", name)
    return [name for name in features if name in available_cols]


def align_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add missing features as 0 or ``'Unknown'``, and place the feature columns last, in order."""
    defaults = {
        name: lit(UNKNOWN if name in CATEGORICAL_FEATURES else 0.0) for name in features
    }
    non_feature_cols = [name for name in df.columns if name not in features]
    return add_missing_columns(df, defaults).select(*non_feature_cols, *features)
