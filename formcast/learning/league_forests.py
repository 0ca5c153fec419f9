"""Train one random forest per league, sharing the same Spark jobs across leagues.

MLlib fits one model per call, which does not scale to thousands of leagues, and fitting each
league in a single task does not scale to large leagues. Instead, all trees of all leagues are
trained level-wise, one level per pass: rows are aggregated into histograms by node, feature and
bin, and each node picks its best split. Histograms use partial aggregation, so league size is
not a bottleneck.

A small league has more histogram entries than rows, so it is shuffled once and fitted in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    explode,
    flatten,
    floor,
    get,
    least,
    lit,
    map_concat,
    map_filter,
    map_from_entries,
    pmod,
    rint,
    sequence,
    sort_array,
    struct,
    transform,
    transform_values,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from formcast.evaluation.metrics import class_count_aggs
from formcast.functions.numbers import flag, uniform_draw
from formcast.learning.preprocessing import GroupedPreprocessing
from formcast.learning.small_forests import (
    POISSON_CDF,
    ROOT,
    TREE_SCHEMA,
    ForestParams,
    grow_league_forest,
)
from formcast.operators.joins import lookup_join
from formcast.session import add_package_to_worker_path, estimate_task_count
from formcast.sources.scratch import materialize, release

_LEAGUE_KEYS = ["league_id"]
_TREE_KEYS = ["league_id", "tree"]
_SHARD_ROWS = 20_000
_MIN_ROWS_PER_TASK = 4_000


@dataclass(frozen=True)
class LeagueForests:
    """Per-league random forests, stored as one row per tree, and their fitted preprocessing."""

    preprocessing: GroupedPreprocessing
    trees: DataFrame
    depth: int

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        features: Sequence[str],
        params: ForestParams = ForestParams(),
    ) -> LeagueForests:
        """Fit a forest with balanced class weights for each league that has both classes."""
        leagues = materialize(
            train.groupBy(*_LEAGUE_KEYS)
            .agg(*class_count_aggs())
            .filter((col("winners") > 0) & (col("losers") > 0))
        )
        num_tasks = estimate_task_count(
            train.sparkSession, train.count(), _MIN_ROWS_PER_TASK
        )
        train = lookup_join(train, leagues, _LEAGUE_KEYS, "inner")
        preprocessing = GroupedPreprocessing.fit(train, features, _LEAGUE_KEYS)
        # Random sampling in the single-task path only supports integer IDs.
        has_integer_ids = {
            dict(train.dtypes)[x] for x in (*_LEAGUE_KEYS, "result_id")
        } <= {"int", "bigint"}
        is_small = (col("winners") + col("losers") <= _SHARD_ROWS) & lit(
            has_integer_ids
        )
        forests = []
        if has_integer_ids:
            small_df = _binned(preprocessing, train.filter(is_small))
            forests.append(_grow_in_tasks(small_df, params, num_tasks))
        if not forests or not leagues.filter(~is_small).isEmpty():
            large_df = _binned(preprocessing, train.filter(~is_small))
            initial_trees = _init_trees(
                leagues.filter(~is_small), len(features), params
            )
            forests.append(
                _grow_by_level(
                    large_df, initial_trees, len(features), params, num_tasks
                )
            )
        trees = reduce(DataFrame.unionByName, forests)
        release(leagues)
        return cls(preprocessing, trees, params.depth)

    def score(self, df: DataFrame) -> DataFrame:
        """Predict ``probability`` for each labelled result, dropping leagues without a forest."""
        row_tree_pairs = lookup_join(
            _binned(self.preprocessing, df), self.trees, _LEAGUE_KEYS, "inner"
        )
        leaf_df = _descend(row_tree_pairs, self.depth)
        train_rows = (col("winners") + col("losers")).alias("train_rows")
        return leaf_df.groupBy("result_id", *_LEAGUE_KEYS, "winner", train_rows).agg(
            avg(col("chances")[col("node")]).alias("probability")
        )


def _grow_in_tasks(
    binned_df: DataFrame, params: ForestParams, num_tasks: int
) -> DataFrame:
    def fit_league(league_table: pa.Table) -> pa.Table:
        return grow_league_forest(params, league_table)

    add_package_to_worker_path(binned_df.sparkSession)
    train_df = binned_df.select(
        *_LEAGUE_KEYS, "winners", "losers", "result_id", "winner", "bins"
    )
    by_league = train_df.repartition(num_tasks, *_LEAGUE_KEYS).groupBy(*_LEAGUE_KEYS)
    return materialize(by_league.applyInArrow(fit_league, TREE_SCHEMA))


def _grow_by_level(
    binned_df: DataFrame,
    trees: DataFrame,
    num_features: int,
    params: ForestParams,
    num_tasks: int,
) -> DataFrame:
    # Co-locate each league's rows so that most of the aggregation happens before the shuffle.
    num_shards = ceil((col("winners") + col("losers")) / _SHARD_ROWS)
    train_df = materialize(
        binned_df.repartition(
            num_tasks, *_LEAGUE_KEYS, pmod(xxhash64("result_id"), num_shards)
        )
        .select(*_LEAGUE_KEYS, "result_id", "winner", "bins")
        .sortWithinPartitions(*_LEAGUE_KEYS)
    )
    for level in range(params.depth):
        splits = _find_best_splits(
            _build_histograms(train_df, trees, level, params), params, num_tasks
        )
        previous_trees = trees
        trees = materialize(_apply_splits(trees, splits, num_features, params))
        if level:
            release(previous_trees)
    release(train_df)
    return trees.drop("open")


def _binned(preprocessing: GroupedPreprocessing, df: DataFrame) -> DataFrame:
    """Add ``bins`` on an asinh scale, widening away from the mean to limit the bin count."""
    bins = transform("features", lambda value: floor(12 * asinh(value)).cast("int"))
    return preprocessing.with_vector(df).withColumn("bins", bins)


def _sample_candidate_features(
    node: Column, num_features: int, params: ForestParams
) -> Column:
    """Sample ``ceil(sqrt(num_features))`` features as split candidates for a node."""

    def with_random_key(feature: Column) -> Column:
        sort_key = uniform_draw(params.seed, "feature", *_TREE_KEYS, node, feature)
        return struct(sort_key.alias("draw"), feature.alias("feature"))

    shuffled = sort_array(
        transform(sequence(lit(0), lit(num_features - 1)), with_random_key)
    )
    return F.slice(shuffled["feature"], 1, math.ceil(math.sqrt(num_features)))


def _init_trees(
    leagues: DataFrame, num_features: int, params: ForestParams
) -> DataFrame:
    """Initialize each league's trees with only a root node.

    Three maps are keyed by node ID: ``splits`` holds the chosen splits, ``chances`` the weighted
    fraction of winners, and ``open`` the candidate features of nodes that can still be split.
    """
    root = lit(ROOT)
    trees = leagues.withColumn("tree", explode(sequence(lit(1), lit(params.trees))))
    return trees.withColumns(
        {
            "splits": create_map().cast("map<int, struct<feature: int, bin: int>>"),
            "chances": create_map(root, lit(0.5)),
            "open": create_map(
                root, _sample_candidate_features(root, num_features, params)
            ),
        }
    )


def _descend(row_tree_pairs: DataFrame, max_depth: int) -> DataFrame:
    """Traverse each row's tree for up to ``max_depth`` levels and add the ``node`` reached."""
    node = col("node")
    split = try_element_at("splits", node)
    child = 2 * node + (get("bins", split["feature"]) > split["bin"]).cast("int")
    df = row_tree_pairs.withColumn("node", lit(ROOT))
    for _ in range(max_depth):
        df = df.withColumn("node", coalesce(child, node))
    return df


def _build_histograms(
    df: DataFrame, trees: DataFrame, level: int, params: ForestParams
) -> DataFrame:
    """Sum row counts and class weights per bootstrap sample by open node, feature and bin."""
    bootstrap_count = sum(flag(col("draw") >= threshold) for threshold in POISSON_CDF)
    is_winner = col("winner") == 1
    bootstrap_df = (
        lookup_join(df, trees, _LEAGUE_KEYS)
        .withColumn("draw", uniform_draw(params.seed, "bootstrap", "tree", "result_id"))
        .withColumn("copies", bootstrap_count)
    )
    candidates = when(col("copies") > 0, try_element_at("open", col("node")))
    return (
        _descend(bootstrap_df, level)
        .withColumn("feature", explode(candidates))
        .groupBy(*_TREE_KEYS, "node", "feature", get("bins", "feature").alias("bin"))
        .agg(
            count("*").alias("rows"),
            F.sum(when(is_winner, col("copies") / col("winners")).otherwise(0)).alias(
                "wins"
            ),
            F.sum(when(~is_winner, col("copies") / col("losers")).otherwise(0)).alias(
                "losses"
            ),
        )
    )


def _find_best_splits(
    histograms: DataFrame, params: ForestParams, num_tasks: int
) -> DataFrame:
    """Return each node's split with the highest Gini gain and its children's win probabilities."""
    stat_cols = ("rows", "wins", "losses")
    bin_window = Window.partitionBy(*_TREE_KEYS, "node", "feature").orderBy("bin")
    cumulative_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    left = {name: col(f"left_{name}") for name in stat_cols}
    total = {name: col(f"total_{name}") for name in stat_cols}
    right = {name: total[name] - left[name] for name in stat_cols}

    def win_probability(side: dict[str, Column]) -> Column:
        return try_divide(side["wins"], side["wins"] + side["losses"])

    def impurity(side: dict[str, Column]) -> Column:
        return win_probability(side) * side["losses"]

    # Round so that equally good splits tie regardless of floating-point summation order.
    gain = rint(1e12 * (impurity(total) - impurity(left) - impurity(right)))
    candidate_split = struct(
        gain.alias("gain"),
        "feature",
        "bin",
        array(win_probability(left), win_probability(right)).alias("chances"),
    )
    return (
        histograms.repartition(num_tasks, *_TREE_KEYS)
        .select(
            "*",
            *(
                F.sum(name).over(cumulative_window).alias(f"left_{name}")
                for name in stat_cols
            ),
            *(
                F.sum(name).over(total_window).alias(f"total_{name}")
                for name in stat_cols
            ),
        )
        .filter((least(left["rows"], right["rows"]) >= params.leaf_rows) & (gain > 0))
        .groupBy(*_TREE_KEYS, "node")
        .agg(F.max(candidate_split).alias("best"))
        .select(*_TREE_KEYS, "node", "best.*")
    )


def _apply_splits(
    trees: DataFrame, splits: DataFrame, num_features: int, params: ForestParams
) -> DataFrame:
    """Add one level of splits to the trees and mark impure children as open for the next level."""
    new_splits = splits.groupBy(*_TREE_KEYS).agg(
        collect_list(struct("node", struct("feature", "bin"))).alias("decisions"),
        flatten(collect_list(transform("chances", _child_node))).alias("children"),
    )

    def extend_map(map_col: str, entries_col: str) -> Column:
        return coalesce(
            map_concat(map_col, map_from_entries(entries_col)), col(map_col)
        )

    impure_nodes = map_filter(
        map_from_entries("children"), lambda _, p: (p > 0) & (p < 1)
    )
    updated_cols = {
        "splits": extend_map("splits", "decisions"),
        "chances": extend_map("chances", "children"),
        "open": transform_values(
            impure_nodes,
            lambda node, _: _sample_candidate_features(node, num_features, params),
        ),
    }
    return (
        trees.join(new_splits, _TREE_KEYS, "left")
        .withColumns(updated_cols)
        .drop("decisions", "children")
    )


def _child_node(chance: Column, side: Column) -> Column:
    return struct((2 * col("node") + side).alias("node"), chance.alias("chance"))
