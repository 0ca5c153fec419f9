"""Hyperparameter search on the validation split."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from formcast.evaluation.roc import roc_auc
from formcast.learning.bundle import ModelBundle
from formcast.learning.models import (
    RANDOM_FOREST,
    resolve_hyperparameters,
    with_probability,
)
from formcast.learning.training import fit, tune_bundle_threshold
from formcast.learning.training_sets import TrainingSets
from formcast.session import map_concurrently
from formcast.sources.scratch import materialize, release

Hyperparameters = Mapping[str, object]

_MAX_CONCURRENT_CANDIDATES = 6


@dataclass(frozen=True)
class SearchResult:
    """The ``candidates``, their ``val_aucs``, and the ``best`` candidate's index and ``bundle``.

    ``scores`` contains every validation and test row once per ``candidate`` (a zero-based index).
    """

    candidates: Sequence[Hyperparameters]
    val_aucs: Sequence[float | None]
    best: int
    bundle: ModelBundle
    scores: DataFrame

    def report(self) -> DataFrame:
        """Return the scores with the searched hyperparameters, ``val_auc`` and ``is_best``."""
        resolved = [
            resolve_hyperparameters(self.bundle.model_type, candidate)
            for candidate in self.candidates
        ]
        param_names = dict.fromkeys(
            name for candidate in self.candidates for name in candidate
        )
        array_cols = {
            name: lit([params[name] for params in resolved]) for name in param_names
        }
        array_cols["val_auc"] = lit(list(self.val_aucs)).cast("array<double>")
        candidate_cols = {
            name: values[col("candidate")] for name, values in array_cols.items()
        }
        return self.scores.withColumns(
            {**candidate_cols, "is_best": col("candidate") == self.best}
        )


def build_param_grid(**choices: Sequence[object]) -> list[Hyperparameters]:
    """Return the Cartesian product of the given values, with the last parameter varying fastest."""
    return [dict(zip(choices, values)) for values in product(*choices.values())]


def search_hyperparameters(
    sets: TrainingSets,
    candidates: Sequence[Hyperparameters],
    model_type: str = RANDOM_FOREST,
    oversample: bool = False,
) -> SearchResult:
    """Fit every candidate, select the best by exact validation ROC AUC and tune its threshold.

    All candidates share one preprocessed, binned matrix. Ties go to the first candidate listed,
    including when the validation split is missing a class. Test rows are scored for the report
    but do not affect model selection.
    """
    if not candidates:
        raise ValueError("There are no candidate settings to choose from.")
    spark = sets.table.sparkSession

    def fit_candidate(params: Hyperparameters) -> ModelBundle:
        return fit(sets, model_type, oversample, tune=True, **params)

    bundles = map_concurrently(
        spark, fit_candidate, candidates, _MAX_CONCURRENT_CANDIDATES
    )
    prepared_df = sets.preprocessing.with_vector(sets.held_out())
    vectors_df = materialize(
        prepared_df.select("result_id", "split_name", "winner", "features")
    )
    scored_dfs = (
        with_probability(bundle.model, vectors_df).withColumn("candidate", lit(idx))
        for idx, bundle in enumerate(bundles)
    )
    scores_df = materialize(reduce(DataFrame.union, scored_dfs))
    release(vectors_df)

    val_df = scores_df.filter(col("split_name") == "val")
    auc_by_candidate = dict(
        roc_auc(val_df, ["candidate"]).select("candidate", "roc_auc").collect()
    )
    val_aucs = [auc_by_candidate.get(idx) for idx in range(len(bundles))]
    best_idx = max(range(len(bundles)), key=lambda idx: val_aucs[idx] or 0)
    bundle = tune_bundle_threshold(
        bundles[best_idx], sets, val_df.filter(col("candidate") == best_idx)
    )
    return SearchResult(candidates, val_aucs, best_idx, bundle, scores_df)
