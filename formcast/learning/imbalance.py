"""Class imbalance handling: class weights and SMOTE oversampling of winners."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    floor,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from formcast.evaluation.metrics import class_count_aggs
from formcast.functions.numbers import uniform_draw
from formcast.operators.neighbours import approximate_neighbours, nearest_neighbours
from formcast.operators.ranking import with_row_number
from formcast.session import estimate_task_count
from formcast.sources.scratch import materialize

log = logging.getLogger(__name__)

SEED = 42
NUM_NEIGHBOURS = 5
_DRAWS_PER_TASK = 20_000


class ClassWeights(NamedTuple):
    """The training weight of a row in each class."""

    winner: float
    loser: float

    def of_row(self) -> Column:
        return when(col("winner") == 1, self.winner).otherwise(self.loser)


EQUAL_WEIGHTS = ClassWeights(1.0, 1.0)
# A typical race has one winner and 19 other cars.
BOOSTING_WEIGHTS = ClassWeights(19.0, 1.0)


class ClassSizes(NamedTuple):
    """The row count of each class."""

    winners: int = 0
    losers: int = 0

    @classmethod
    def of(cls, labelled_df: DataFrame) -> ClassSizes:
        return cls(*labelled_df.agg(*class_count_aggs()).first())

    @property
    def rows(self) -> int:
        return self.winners + self.losers

    @property
    def balanced_weights(self) -> ClassWeights:
        """The weights that give each class half of the total weight."""
        return ClassWeights(*(self.rows / (2 * max(size, 1)) for size in self))

    def shortfall(self, num_neighbours: int = NUM_NEIGHBOURS) -> int:
        """Return how many winners oversampling adds: 0 if they are too few or not the minority."""
        return (
            max(self.losers - self.winners, 0) if self.winners > num_neighbours else 0
        )

    def oversampled(self) -> ClassSizes:
        """Return the class sizes after oversampling."""
        return self._replace(winners=self.winners + self.shortfall())


def with_class_weights(labelled_df: DataFrame) -> DataFrame:
    """Add the forest's ``balanced_weight`` and the fixed ``boosting_weight`` to training rows."""
    return labelled_df.withColumns(
        {
            "balanced_weight": ClassSizes.of(labelled_df).balanced_weights.of_row(),
            "boosting_weight": BOOSTING_WEIGHTS.of_row(),
        }
    )


def winner_neighbours(
    train_df: DataFrame,
    dimensions: int,
    num_neighbours: int = NUM_NEIGHBOURS,
    exact: bool = True,
) -> DataFrame:
    """Find each winner's nearest other winners, from ``result_id``, ``winner`` and ``features``."""
    search_fn = nearest_neighbours if exact else approximate_neighbours
    neighbours_df = search_fn(
        _materialize_winner_vectors(train_df), dimensions, num_neighbours
    )
    return neighbours_df.withColumnRenamed("id", "result_id")


def without_oversampling(train_df: DataFrame) -> DataFrame:
    """Return the training rows in the output schema of ``oversample``, with no synthetic rows."""
    return train_df.select(
        lit(False).alias("is_synthetic"),
        col("result_id").alias("row_id"),
        "winner",
        lit(None).cast("bigint").alias("base_id"),
        lit(None).cast("bigint").alias("neighbour_id"),
        lit(None).cast("double").alias("blend"),
        "features",
    )


def oversample(
    train_df: DataFrame,
    sizes: ClassSizes,
    dimensions: int,
    num_neighbours: int = NUM_NEIGHBOURS,
    seed: int = SEED,
    exact: bool = True,
) -> DataFrame:
    """Return the training rows plus enough synthetic winners to balance the classes.

    Uses SMOTE (Chawla et al., 2002): each new row is interpolated by a random ``blend`` factor
    between a random winner and one of its nearest other winners. Random values are hashes of the
    row number, so they are independent of partitioning and stable across task retries. If ``exact``
    is false, neighbours come from the approximate search, whose cost is close to linear.
    """
    num_synthetic = sizes.shortfall(num_neighbours)
    if not num_synthetic:
        if sizes.winners <= num_neighbours:
            log.warning("Not oversampling: %d winners are too few.", sizes.winners)
        return without_oversampling(train_df)

    winners_df = _materialize_winner_vectors(train_df)
    bases_df = with_row_number(
        winners_df.select("id"), [], ["id"], "base_number", sizes.winners, "bigint"
    )
    search_fn = nearest_neighbours if exact else approximate_neighbours
    neighbours_df = search_fn(winners_df, dimensions, num_neighbours)
    neighbour_list = collect_list(struct("neighbour_rank", "neighbour_id", "towards"))
    adjacency_df = materialize(
        neighbours_df.join(winners_df.toDF("neighbour_id", "towards"), "neighbour_id")
        .repartition("id")
        .groupBy("id")
        .agg(sort_array(neighbour_list).alias("ends"))
        .join(winners_df, "id")
        .join(bases_df, "id")
    )

    def random_index(num_choices: int, salt: str) -> Column:
        return floor(uniform_draw(seed, salt, "row_id") * num_choices)

    num_tasks = estimate_task_count(
        train_df.sparkSession, num_synthetic, _DRAWS_PER_TASK
    )
    ids_df = train_df.sparkSession.range(
        1, num_synthetic + 1, numPartitions=num_tasks
    ).toDF("row_id")
    draws_df = ids_df.withColumn("base_number", random_index(sizes.winners, "base") + 1)
    # Every draw matches a base row. The left join only preserves the partitioning of the draws.
    sampled_df = draws_df.join(adjacency_df, "base_number", "left").withColumns(
        {
            "end": get("ends", random_index(num_neighbours, "neighbour").cast("int")),
            "blend": uniform_draw(seed, "blend", "row_id"),
        }
    )
    # Unrolled per dimension, since Spark codegen does not support expressions with lambdas.
    exprs = (
        f"vector[{n}] + blend * (end.towards[{n}] - vector[{n}])"
        for n in range(dimensions)
    )
    interpolated = array(*map(expr, exprs))
    synthetic_df = sampled_df.select(
        lit(True), "row_id", lit(1), "id", "end.neighbour_id", "blend", interpolated
    )
    return without_oversampling(train_df).union(synthetic_df)


def _materialize_winner_vectors(train_df: DataFrame) -> DataFrame:
    winners_df = train_df.filter(col("winner") == 1)
    return materialize(winners_df.select("result_id", "features").toDF("id", "vector"))
